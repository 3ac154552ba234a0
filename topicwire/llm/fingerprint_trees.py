"""Near-duplicate texts by SimHash fingerprints, linked through BK-trees.

Every child in a BK-tree hangs on an edge that names its distance in bits to the
parent. A search from a node needs only the edges within the radius around its own
distance. Fingerprints within a radius of ``r`` bits agree on at least one of
``r + 1`` blocks of bits, so each value of a block has a tree of its own, and a
fingerprint is searched in the few trees that can hold a near one. A block value
with very many fingerprints gets several trees of a bounded size, and each is sent
to all slices of that block's fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..operators.components import connected
from ..session import stored
from .tables import bind, lower_ascii, words

BITS = 64
TREE_NODES = 50_000  # fingerprints of one block value in one tree
FOREST_ROWS = 200_000  # fingerprints whose trees one task builds at a time
FRONTIER = 2_000_000  # places of searches that are followed at a time
HASHES_AT_ONCE = 4_000_000


def shingle_texts_hashed(text: Column, size: int) -> Column:
    """XXH64 (seed 42) of every run of ``size`` words joined by spaces; fewer words count as one run, no words as none."""
    def hashed(of: Column) -> Column:
        runs = F.transform(of, lambda word, at: F.xxhash64(F.concat_ws(" ", word, *(F.get(of, at + k) for k in range(1, size)))))
        return F.slice(runs, 1, F.greatest(F.size(of) - (size - 1), F.least(F.size(of), F.lit(1))))

    return bind(words(text), hashed)


def majority_bits(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each list of hashes, given by where it ends, the bits that are set in over half of it; 0 for an empty one."""
    starts = np.concatenate([[0], ends[:-1]])
    votes, filled = np.zeros(len(ends), np.uint64), np.flatnonzero(ends > starts)
    if len(filled):
        half = (ends - starts)[filled] / 2
        for bit in range(BITS):
            ones = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(1)).astype(np.int32), starts[filled], dtype=np.int64)
            votes[filled] |= (ones > half).astype(np.uint64) << np.uint64(bit)
    return votes


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id`` and ``fingerprint`` of rows with an ``id`` and its hashes; long batches are counted in slices."""
    for batch in batches:
        lists = batch["hashes"]
        ends = lists.offsets.to_numpy()[1:].astype(np.int64) - lists.offsets[0].as_py()
        hashes = lists.flatten().to_numpy().view(np.uint64)
        found, first, done = [np.empty(0, np.uint64)], 0, 0
        while first < len(ends):
            last = max(first + 1, int(np.searchsorted(ends, done + HASHES_AT_ONCE, "right")))
            found.append(majority_bits(hashes[done:ends[last - 1]], ends[first:last] - done))
            first, done = last, int(ends[last - 1])
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.concatenate(found).view(np.int64))], ["id", "fingerprint"])


class Forest:
    """BK-trees over 64-bit numbers, one for each ``tree`` number; numbers of one tree differ."""

    def __init__(self, values: np.ndarray, trees: np.ndarray):
        self.values, self.roots_from = values, len(values)
        place = (self.roots_from + trees) * (BITS + 1)  # a node's parent and edge as one number; roots hang on their tree
        waiting, places, nodes = np.arange(len(values)), [], []
        while len(waiting):
            filled, first, at = np.unique(place[waiting], return_index=True, return_inverse=True)
            places.append(filled)
            nodes.append(waiting[first])
            parent = waiting[first][at]
            left = waiting != parent
            waiting, parent = waiting[left], parent[left]
            place[waiting] = parent * (BITS + 1) + np.bitwise_count(values[waiting] ^ values[parent])
        places, nodes = np.concatenate(places or [waiting]), np.concatenate(nodes or [waiting])
        order = np.argsort(places)
        self.places, self.nodes = places[order], nodes[order]

    def near(self, searched: np.ndarray, trees: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a place in ``searched`` and a node of its tree that differ in at most ``radius`` bits."""
        root = (self.roots_from + trees) * (BITS + 1)
        open_places, found = [(np.arange(len(searched)), root, root)], []
        while open_places:
            query, low, high = open_places.pop()
            first = np.searchsorted(self.places, low)
            count = np.searchsorted(self.places, high, "right") - first
            if count.sum() > FRONTIER and len(query) > 1:
                half = len(query) // 2
                open_places += [(query[:half], low[:half], high[:half]), (query[half:], low[half:], high[half:])]
                continue
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            query, node = np.repeat(query, count), self.nodes[np.repeat(first, count) + within]
            if not len(query):
                continue
            distance = np.bitwise_count(searched[query] ^ self.values[node]).astype(np.int64)
            hit = distance <= radius
            found.append((query[hit], node[hit]))
            edges = node * (BITS + 1)
            open_places.append((query, edges + np.maximum(distance - radius, 1), edges + np.minimum(distance + radius, BITS)))
        query, node = (np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 2
        return query, node


def merged(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For 0 to ``count`` - 1, the smallest number reachable over the links ``a``-``b``."""
    least = np.arange(count)
    while True:
        a, b = least[a], least[b]
        apart = a != b
        if not apart.any():
            return least
        a, b = a[apart], b[apart]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (further := least[least]).tolist() != least.tolist():
            least = further


def _linker(radius: int) -> Callable[[pa.Table], pa.Table]:
    """The function that builds the trees of some block values and links the fingerprints searched in them."""
    def link(rows: pa.Table) -> pa.Table:
        ids, first = np.unique(rows["id"].to_numpy(), return_index=True)
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        keys = np.stack([rows[c].to_numpy() for c in ("block", "bits", "tree", "searching")], axis=1)
        trees = np.unique(keys, axis=0, return_inverse=True)[1].reshape(-1)
        inside = rows["slice"].to_numpy() == rows["tree"].to_numpy()
        searching = np.flatnonzero(rows["slice"].to_numpy() == rows["searching"].to_numpy())
        members = np.flatnonzero(inside)
        query, node = Forest(values[members], trees[members]).near(values[searching], trees[searching], radius)
        number = np.searchsorted(ids, rows["id"].to_numpy())
        least = merged(len(ids), number[searching[query]], number[members[node]])
        linked = np.flatnonzero(least != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[least[linked]]})

    return link


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``-``b`` that join all ``id`` whose ``fingerprint`` are at most ``radius`` bits apart, directly or over others.

    Fingerprints don't repeat. A task that finds a whole family within the radius
    returns one link for each member, not all pairs.
    """
    edges = [BITS * k // (radius + 1) for k in range(radius + 2)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    blocks = F.array(*(F.struct(F.lit(k).alias("block"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                       for k, m in enumerate(signed)))
    places = prints.select("id", "fingerprint", F.inline(blocks))
    crowded = places.groupBy("block", "bits").agg(F.ceil(F.count("*") / TREE_NODES).alias("slices")).where("slices > 1")
    slices = F.coalesce("slices", F.lit(1))
    dealt = places.join(stored(crowded, "crowded-blocks"), ["block", "bits"], "left").withColumn("slice", F.pmod(F.xxhash64("fingerprint"), slices))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1))) \
        .select("id", "fingerprint", "block", "bits", "slice", F.least("slice", "_other").alias("tree"), F.greatest("slice", "_other").alias("searching"))
    forests = max(1, -(-prints.count() * len(masks) // FOREST_ROWS))
    forest = F.pmod(F.xxhash64("block", "bits", "tree", "searching"), F.lit(forests))
    return dealt.groupBy(forest).applyInArrow(_linker(radius), "a long, b long")


def fingerprint_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, radius: int = 2) -> DataFrame:
    """One row per text: key, ``fingerprint`` (a long) and ``component_id``, the smallest key reachable over links.

    Each occurrence of a run of words votes on every bit of the fingerprint; A-Z count
    as lower case. Texts link if at most ``radius`` bits differ. A null text and
    one without words have fingerprint 0 and link like any other. Keys are whole numbers
    without repeats. All other columns are ignored.
    """
    hashed = docs.select(F.col(key).cast("long").alias("id"), shingle_texts_hashed(lower_ascii(F.col(text)), shingle_words).alias("hashes"))
    prints = stored(hashed.mapInArrow(_fingerprints, "id long, fingerprint long"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct-fingerprints")
    groups = connected(stored(near_links(distinct, radius), "near-links"))
    groups = stored(distinct.join(groups, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id")), "groups")
    return prints.join(groups, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")
