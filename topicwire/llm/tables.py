"""Small helpers of the corpus operators: stored intermediate tables and per-row bindings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

#: Words are runs of anything but blanks, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case; all other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def shingle_hashes(of: Column, size: int) -> Column:
    """One 64-bit hash per run of ``size`` words; fewer words count as one run, no words as none."""
    def run(word: Column, at: Column) -> Column:
        return F.xxhash64(word, *(F.get(of, at + k) for k in range(1, size)))

    return F.slice(F.transform(of, run), 1, F.greatest(F.size(of) - (size - 1), F.least(F.size(of), F.lit(1))))
