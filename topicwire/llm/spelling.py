"""Spelling variants of words, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at most two
in all, and its length by at most one. Words of each length are split into boxes of
letter counts, first over the cluster and then within each task. A search only
enters boxes that lie near enough, and the order of letters decides at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import stored
from .tables import lower_ascii

#: Words are runs of these letters; only A-Z are put in lower case.
LETTERS = r"[A-Za-zÀ-ÿ]+"
N_LETTERS = 26 + 64
LEAF_WORDS = 20_000  # words of one length in one task, about
SAMPLE_WORDS = 20_000  # words that place the splits between tasks
BUCKET_WORDS = 24  # words that a search compares without further splits
PAIRS_AT_ONCE = 200_000


class Split(NamedTuple):
    """Words with at most ``most`` of ``letter`` go to ``low``, others to ``high``; leaves are numbers."""

    letter: int
    most: int
    low: Split | int
    high: Split | int


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; null texts have none."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS), F.lit(0))
    found = docs.select(F.explode(F.filter(runs, lambda w: F.length(w) >= least_length)).alias("word"))
    return found.groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has each letter."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * N_LETTERS + np.where(letters < 128, letters - ord("a"), letters - ord("À") + 26), minlength=N_LETTERS * len(words))
    return counts.reshape(-1, N_LETTERS).astype(np.int16)


def _best_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The letter and number that cut the words most evenly; None if all have the same letters."""
    ordered = np.sort(counts, axis=0)
    middle = ordered[(len(counts) - 1) // 2]
    most = np.where(middle == ordered[-1], middle - 1, middle)
    low = (counts <= most).sum(axis=0)
    letter = int(np.argmax(np.minimum(low, len(counts) - low)))
    return (letter, int(most[letter])) if 0 < low[letter] < len(counts) else None


def _tree(counts: np.ndarray, members: np.ndarray, size: float, leaves: list[np.ndarray]) -> Split | int:
    """Splits ``members`` until at most ``size`` are together, or all have the same letters; appends to ``leaves``."""
    cut = _best_split(counts[members]) if len(members) > size else None
    if cut is None:
        leaves.append(members)
        return len(leaves) - 1
    low = counts[members, cut[0]] <= cut[1]
    return Split(*cut, _tree(counts, members[low], size, leaves), _tree(counts, members[~low], size, leaves))


def _reached(tree: Split | int, counts: np.ndarray, fewer: int, more: int) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves whose boxes hold words with ``fewer`` letters taken from and ``more`` added to the searched ones.

    Yields each leaf with the rows of ``counts`` that reach it.
    """
    waiting = [(tree, np.arange(len(counts)), np.zeros(len(counts), np.int16), np.zeros(len(counts), np.int16), {})]
    while waiting:
        node, rows, taken, added, box = waiting.pop()
        if not len(rows):
            continue
        if not isinstance(node, Split):
            yield node, rows
            continue
        here, (least, most) = counts[rows, node.letter], box.get(node.letter, (0, np.iinfo(np.int16).max))
        for child, low, high in ((node.low, least, min(most, node.most)), (node.high, max(least, node.most + 1), most)):
            # A narrower box replaces what its letter has cost so far.
            out = taken + np.maximum(here - high, 0) - np.maximum(here - most, 0)
            into = added + np.maximum(low - here, 0) - np.maximum(least - here, 0)
            near = (out <= fewer) & (into <= more)
            waiting.append((child, rows[near], out[near], into[near], box | {node.letter: (low, high)}))


def _codes(words: list[str]) -> np.ndarray:
    """The code points of each word in a row, filled up with at least one 0."""
    width = max(map(len, words), default=0) + 1
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether ``long`` is ``short`` with one letter replaced, or with one more; both given as rows of code points.

    All rows hold such pairs of one kind: equally long words, or words with one letter more.
    """
    same = short == long
    start = np.where(same.all(axis=1), same.shape[1], np.argmin(same, axis=1))  # letters until the first difference
    behind = np.arange(same.shape[1]) > start[:, None]
    replaced = (same | ~behind).all(axis=1) & (start < same.shape[1])
    moved = np.concatenate([np.zeros((len(short), 1), short.dtype), short[:, :-1]], axis=1)
    inserted = ((moved == long) | ~behind).all(axis=1)
    return np.where((short != 0).sum(axis=1) == (long != 0).sum(axis=1), replaced, inserted)


def _near_in_leaf(rows: pa.Table) -> pa.Table:
    """Searches the words of one task's leaf: how many are near each searched word, and the most frequent of them."""
    words, n, longer = rows["word"].to_pylist(), rows["n"].to_numpy(), rows["longer"].to_numpy()
    counts, codes = letter_counts(words), _codes(words)
    counts = np.ascontiguousarray(counts[:, counts.any(axis=0)])
    leaves, found = [], []
    tree = _tree(counts, np.flatnonzero(rows["kept"].to_numpy(zero_copy_only=False)), BUCKET_WORDS, leaves)
    for by in np.unique(longer):  # than the words of the leaf
        searched, changed = np.flatnonzero(longer == by), 1 if by else 2
        for leaf, reached in _reached(tree, counts[searched], int(by >= 0), int(by <= 0)):
            members, reached = leaves[leaf], searched[reached]
            for part in np.array_split(reached, 1 + len(reached) * len(members) // PAIRS_AT_ONCE):
                differing = np.abs(counts[part][:, None] - counts[members]).sum(axis=2, dtype=np.int16)
                query, point = np.nonzero(differing == changed)
                query, point = part[query], members[point]
                near = one_edit_apart(codes[point if by > 0 else query], codes[query if by > 0 else point])
                found.append(np.stack([query[near], point[near]]))
    query, point = np.concatenate(found, axis=1) if found else np.empty((2, 0), np.int64)
    alphabetic = np.argsort(np.argsort(np.array(words, str)))
    order = np.lexsort((alphabetic[point], -n[point], query))
    who, first, near = np.unique(query[order], return_index=True, return_counts=True)
    best = point[order][first]
    texts = rows["word"].combine_chunks()
    return pa.table({"word": texts.take(pa.array(who)), "n_near": near.astype(np.int64), "near": texts.take(pa.array(best)), "near_n": n[best]})


def near_words(counted: DataFrame) -> DataFrame:
    """For each ``word`` that has near words: ``n_near``, their number, and ``near`` and ``near_n``, the most frequent one.

    ``counted`` holds each ``word`` once, with its ``n``. A sample of about ``SAMPLE_WORDS``
    words places the splits between tasks, which only shares out the work: every word
    lies in one leaf and is searched in all leaves that can hold a near one.
    """
    one_in = max(1, counted.count() // SAMPLE_WORDS)
    sample: dict[int, list[str]] = {}
    for (word,) in counted.where(F.pmod(F.xxhash64("word"), F.lit(one_in)) == 0).select("word").toLocalIterator():
        sample.setdefault(len(word), []).append(word)
    trees = {length: _tree(letter_counts(some), np.arange(len(some)), LEAF_WORDS / one_in, []) for length, some in sample.items()}

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sends each word to its own leaf, to be kept and searched, and to the other leaves that may hold near ones."""
        for batch in batches:
            words, parts = batch["word"].to_pylist(), []
            counts, lengths = letter_counts(words), np.array([len(w) for w in words])
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                own = np.zeros(len(rows), np.int64)
                for leaf, inside in _reached(trees.get(length, 0), counts[rows], 0, 0):
                    own[inside] = leaf
                for by in (-1, 0, 1):
                    for leaf, inside in _reached(trees.get(length - by, 0), counts[rows], int(by >= 0), int(by <= 0)):
                        kept = own[inside] == leaf if by == 0 else np.zeros(len(inside), bool)
                        parts.append((rows[inside], np.full(len(inside), length - by), np.full(len(inside), leaf), np.full(len(inside), by), kept))
            if parts:
                row, *columns = (np.concatenate(part) for part in zip(*parts))
                yield pa.RecordBatch.from_arrays([batch["word"].take(pa.array(row)), batch["n"].take(pa.array(row)), *map(pa.array, columns)],
                                                 ["word", "n", "length", "leaf", "longer", "kept"])

    routed = counted.select("word", "n").mapInArrow(route, "word string, n long, length long, leaf long, longer long, kept boolean")
    found = routed.groupBy("length", "leaf").applyInArrow(_near_in_leaf, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")) \
        .select("word", "n_near", "_best.near", (-F.col("_best.n")).alias("near_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Adds ``root`` to ``word``-``form`` rows: where a word ends by following forms; itself without one."""
    words = forms
    chains = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "word-chains")
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = stored(chains.join(further, "root", "left"), "word-chains")
        chains = longer.select("word", F.coalesce("_next", "root").alias("root"))
        if longer.where("_next is not null").isEmpty():
            return words.join(chains, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(counted: DataFrame, times: int = 5) -> DataFrame:
    """The usual form of every word: the most frequent one with one letter inserted, deleted or replaced.

    ``counted`` holds each ``word`` once with its occurrences ``n``, as ``word_counts`` gives
    them. A form must be at least ``times`` as frequent as the word; equally frequent
    ones rank by code points. Columns: word, form, root (reached by following forms), n,
    n_near (words one letter away) and form_n. No words give no rows.
    """
    counted = stored(counted.select("word", "n"), "word-counts")
    found = counted.join(near_words(counted), "word", "left")
    usual = F.col("near_n") >= times * F.col("n")
    forms = found.select("word", F.when(usual, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(usual, F.col("near_n")).alias("form_n"))
    return with_roots(stored(forms, "word-forms")).select("word", "form", "root", "n", "n_near", "form_n")
