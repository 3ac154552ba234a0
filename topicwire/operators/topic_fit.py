"""Fits LDA by expectation maximisation, and weighs documents under fitted topics.

The counts of all terms in all topics are the only table that every task needs; the vocabulary's
cap bounds it. Documents stay where they are, in blocks beside their own topic
counts, so an iteration moves nothing but the tasks' sums per term. A block's
numbers have a row per topic, so that numpy goes through them in one piece, and blocks are small enough
for a processor's cache. Tables of all terms have a row per term, as a block needs few of them.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

#: Terms whose sums are added up in one task.
TERM_RANGE = 16_384
#: Documents that are worked on at once.
BLOCK_DOCS = 2_000


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: the place of each document's first term, the terms of the block, each entry's term among them, and its weight."""
    for batch in (whole.slice(low, BLOCK_DOCS) for whole in batches for low in range(0, whole.num_rows, BLOCK_DOCS)):
        terms, weights = batch.column(0), batch.column(1)
        doc = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy(zero_copy_only=False))
        ids, weight = terms.flatten().to_numpy(), weights.flatten().to_numpy()
        doc, ids, weight = doc[weight > 0], ids[weight > 0], weight[weight > 0]
        if len(ids):
            own, at = np.unique(ids, return_inverse=True)
            block = np.flatnonzero(np.diff(doc, prepend=-1)), own, at.astype("int32"), weight.astype("float32")
            yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(block)], pa.binary())})


def _with_sums(blocks: Iterable[tuple], n_terms: int, k: int) -> Iterator[tuple]:
    """Passes on the blocks with their documents' new topic counts, and then the sums per term, by range of terms."""
    sums = np.zeros((n_terms, k))
    for (first, own, at, weight), shares in blocks:
        shares *= weight / shares.sum(axis=0)
        sums[own] += np.stack([np.bincount(at, share, len(own)) for share in shares], axis=1)
        yield None, ((first, own, at, weight), np.add.reduceat(shares, first, axis=1).astype("float32"))
    for number, low in enumerate(range(0, n_terms, TERM_RANGE)):
        part = sums[low:low + TERM_RANGE]
        found = np.flatnonzero(part.any(axis=1))
        if len(found):
            yield number, (found, part[found])


def _added(parts: Iterable[tuple]) -> Iterator[tuple[int, np.ndarray]]:
    """The total of each range of terms. Sums are added as they come in, so a task holds no more if there are more of them."""
    totals: dict[int, np.ndarray] = {}
    for number, (found, sums) in parts:
        if number not in totals:
            totals[number] = np.zeros((TERM_RANGE, sums.shape[1]))
        totals[number][found] += sums
    yield from totals.items()


def fit_by_em(vectors: DataFrame, n_terms: int, k: int, iterations: int, seed: int, doc_prior: float, topic_prior: float) -> np.ndarray:
    """Each term's expected count in each topic (a row per term) after ``iterations`` rounds from random shares.

    ``vectors`` has each document's term ids and their weights. The same seed and layout repeat the result.
    """
    context = vectors.sparkSession.sparkContext

    def start(part: int, rows: Iterable) -> Iterator[tuple]:
        random = np.random.default_rng([seed, part])
        blocks = (pickle.loads(row.block) for row in rows)
        return _with_sums(((block, np.ascontiguousarray(random.random((len(block[2]), k)).T)) for block in blocks), n_terms, k)

    def step(topics):
        def improve(rows: Iterable[tuple]) -> Iterator[tuple]:
            def shares(block: tuple, counts: np.ndarray) -> np.ndarray:
                first, own, at, _ = block
                found = np.ascontiguousarray(topics.value[own].T).take(at, axis=1)
                found *= np.repeat(counts + (doc_prior - 1), np.diff(first, append=len(at)), axis=1)
                return found
            return _with_sums(((value[0], shares(*value)) for number, value in rows if number is None), n_terms, k)
        return improve

    held, previous, sent = vectors.mapInArrow(_packed, "block binary").rdd.mapPartitionsWithIndex(start), None, []
    try:
        for left in range(iterations, -1, -1):
            held.persist(StorageLevel.MEMORY_AND_DISK)
            sums = held.filter(lambda row: row[0] is not None).partitionBy(-(-n_terms // TERM_RANGE)).mapPartitions(_added).collect()
            if previous:
                previous.unpersist()
            counts = np.zeros((n_terms, k))
            for number, total in sums:
                part = counts[number * TERM_RANGE:(number + 1) * TERM_RANGE]
                part += total[:len(part)]
            if left:
                sent.append(context.broadcast((counts + (topic_prior - 1)) / (counts.sum(axis=0) + n_terms * (topic_prior - 1))))
                previous, held = held, held.mapPartitions(step(sent[-1]))
        return counts
    finally:
        held.unpersist()
        for topics in sent:
            topics.destroy()


def _digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the log of the gamma function, for positive numbers."""
    shift = sum(1 / (x + k) for k in range(6))
    x = x + 6
    square = 1 / (x * x)
    return np.log(x) - 0.5 / x - square * (1 / 12 - square * (1 / 120 - square / 252)) - shift


def expected_shares(topics: np.ndarray) -> np.ndarray:
    """The geometric mean share of each term in each topic, if ``topics`` are counts of a Dirichlet distribution."""
    return np.exp(_digamma(np.maximum(topics, 1e-12)) - _digamma(np.maximum(topics.sum(axis=0), 1e-12)))


def weigh_documents(ids: np.ndarray, weight: np.ndarray, lengths: np.ndarray, shares: np.ndarray, prior: float) -> np.ndarray:
    """Topic weights of documents by variational inference; all 0 for a document without terms.

    Each document stops once its counts change by less than a thousandth on average,
    so its weights don't depend on the documents beside it.
    """
    ends = np.cumsum(lengths)
    parts = [np.zeros((0, shares.shape[1]))]
    for low in range(0, len(lengths), BLOCK_DOCS):
        own = lengths[low:low + BLOCK_DOCS]
        entries = slice(ends[low] - own[0], ends[low + len(own) - 1])
        parts.append(_weigh_block(ids[entries], weight[entries], own, shares, prior))
    return np.concatenate(parts)


def _weigh_block(ids: np.ndarray, weight: np.ndarray, lengths: np.ndarray, shares: np.ndarray, prior: float) -> np.ndarray:
    k = shares.shape[1]
    out = np.zeros((k, len(lengths)))
    place = np.flatnonzero(lengths)
    counts, lengths, going = np.ones((k, len(place))), lengths[place], np.ones(len(place), bool)
    of_term = np.ascontiguousarray(shares[ids].T)
    for _ in range(100):
        if not len(place):
            break
        of_doc = np.exp(_digamma(counts) - _digamma(counts.sum(axis=0)))
        parts = np.repeat(of_doc, lengths, axis=1)
        parts *= of_term
        parts *= weight / (parts.sum(axis=0) + 1e-100)
        new = prior + np.add.reduceat(parts, np.cumsum(lengths) - lengths, axis=1)
        out[:, place[going]] = new[:, going]
        going &= np.abs(new - counts).mean(axis=0) > 1e-3
        counts = new
        if going.mean() < 0.7:  # taking out the documents that are done costs about as much as a round with them
            entries = np.flatnonzero(np.repeat(going, lengths))
            of_term, weight = of_term.take(entries, axis=1), weight[entries]
            place, counts, lengths, going = place[going], counts[:, going], lengths[going], going[going]
    return (out / np.maximum(out.sum(axis=0), 1e-300)).T
