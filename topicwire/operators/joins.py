"""Joins of the reports: selections, the workbook layout, weights back to articles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

#: Largest side that the layout join sends to every task.
MAX_BROADCAST_ROWS = 1_000_000


def selection_filter(df: DataFrame, selection: Sequence[tuple[int, int, str]] | DataFrame,
                     date: str = "published_date", member: str = "source") -> DataFrame:
    """Rows whose (month, day, member) equals a selected point, any year; no selection keeps all.

    ``selection`` is a short list of points, or a table with columns
    ``month``, ``day`` and ``source``; a table is applied as a left-semi
    join, which adaptive execution broadcasts once its size is known.
    """
    if isinstance(selection, DataFrame):
        points = selection.select(F.col("month").alias("__m"), F.col("day").alias("__d"),
                                  F.col("source").alias("__s")).distinct()
        if points.isEmpty():
            return df
        cond = (F.month(date) == points["__m"]) & (F.dayofmonth(date) == points["__d"]) \
            & (F.col(member) == points["__s"])
        return df.join(points, cond, "left_semi")
    listed = sorted(set(selection))
    if not listed:
        return df
    cond = F.lit(False)
    for month, day, src in listed:
        cond = cond | ((F.month(date) == month) & (F.dayofmonth(date) == day) & (F.col(member) == src))
    return df.where(cond)


def row_index_full_join(report: DataFrame, words: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Report rows beside word rows, matched by row position, full outer.

    The word side is one topic's list. When its size is within ``max_rows``
    it is broadcast: report rows take their word by a broadcast left join,
    and unmatched words are found among the few report rows whose index is a
    word rank, so the report side is never shuffled. A larger word side
    falls back to a shuffled full outer join.
    """
    w = words.select(F.col("rank").cast("bigint").alias("row_index"), "word", "score")
    if w.count() > max_rows:
        return report.join(w, "row_index", "full")
    wb = F.broadcast(w)
    left = report.join(wb, "row_index", "left")
    hit = report.join(F.broadcast(w.select("row_index")), "row_index", "left_semi").select("row_index")
    orphans = w.join(hit, "row_index", "left_anti")
    return left.unionByName(orphans, allowMissingColumns=True)


def topic_metadata_join(weights: DataFrame, docs: DataFrame, key: Sequence[str]) -> DataFrame:
    """Each document's topic weights joined to its article on the document key alone."""
    return weights.join(docs, list(key), "inner")
