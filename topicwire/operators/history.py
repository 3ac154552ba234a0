"""How stored articles changed over time, and when outlets weren't collected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from .ordering import _SEG, _local_window, _segments


def text_versions(rows: DataFrame, key: Sequence[str], order: Sequence[str], texts: Sequence[str], time: str = "fetched_at",
                  n_segments: int | None = None) -> DataFrame:
    """One row per version of each ``key``: an unbroken run of rows that are equal in all ``texts``.

    Rows follow each other by ``order``, nulls first, and null equals null. Versions count from 1; ``first_seen``
    and ``last_seen`` are the limits of ``time``. Rows without a full key are left out. An article that was
    fetched very often lies in several ranges of rows: each range finds its own runs, and the
    ranges' first and last texts tell which runs go on.
    """
    by_order = [F.col(c).asc_nulls_first() for c in order]
    rows = rows.dropna(subset=list(key)).select(*dict.fromkeys([*key, *order, *texts, time]))
    near = _local_window(key, by_order)
    text = F.struct(*texts)
    ranges = _segments(rows, key, by_order, n_segments).withColumn("_text", text)
    ranges = ranges.withColumn("_new", (F.row_number().over(near) > 1) & ~F.lag("_text").over(near).eqNullSafe(F.col("_text")))
    runs = ranges.withColumn("_run", F.sum(F.col("_new").cast("int")).over(near.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(_SEG, *key, "_run", "_text").agg(F.min(time).alias("first_seen"), F.max(time).alias("last_seen"))

    across = Window.partitionBy(*key).orderBy(_SEG)
    ends = runs.groupBy(_SEG, *key).agg(F.min_by("_text", "_run").alias("_first"), F.max_by("_text", "_run").alias("_last"), F.count("*").alias("_runs"))
    ends = ends.withColumn("_added", F.col("_runs") - F.lag("_last").over(across).eqNullSafe(F.col("_first")).cast("int"))
    offsets = ends.select(_SEG, *key, (F.sum("_added").over(across.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_runs")).alias("_offset"))
    return runs.join(offsets, [_SEG, *key]).withColumn("version", (F.col("_offset") + F.col("_run") + 1).cast("int")) \
        .groupBy(*key, "version", "_text").agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")) \
        .select(*key, "version", "_text.*", "first_seen", "last_seen")


def utc_day(time: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def collection_gaps(fetches: DataFrame, outlets: DataFrame) -> DataFrame:
    """The longest runs of days without a successful fetch, per collected outlet, within the days of all ``fetches``.

    A fetch with status ``ok`` succeeded, even without articles. ``n_failed`` counts the other fetches
    in the gap and ``codes`` lists their error codes. Fetches are first summed up per outlet and day.
    """
    fetches = fetches.withColumn("day", utc_day("fetched_at"))
    first, last = fetches.agg(F.min("day"), F.max("day")).first()
    ok = F.coalesce(F.col("status") == "ok", F.lit(False))
    collected = outlets.where("collected").select("source").distinct()
    days = fetches.join(collected, "source", "left_semi").groupBy("source", "day") \
        .agg(F.max(ok).alias("ok"), F.count("*").alias("n"), F.collect_set("code").alias("codes"))
    # The day before the period counts as collected, so that every gap has a day that it follows.
    before = collected.select("source", F.date_sub(F.lit(first).cast("date"), 1).alias("day"), F.lit(True).alias("ok"),
                              F.lit(0).cast("long").alias("n"), F.array().cast("array<string>").alias("codes"))
    by_day = Window.partitionBy("source").orderBy("day")
    follows = F.last(F.when(F.col("ok"), F.col("day")), ignorenulls=True).over(by_day)
    gaps = days.union(before).withColumn("follows", follows).groupBy("source", "follows").agg(
        F.sum(F.when(~F.col("ok"), F.col("n")).otherwise(0)).alias("n_failed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(~F.col("ok"), F.col("codes")))))).alias("codes"))
    until = F.coalesce(F.lead("follows").over(Window.partitionBy("source").orderBy("follows")), F.date_add(F.lit(last).cast("date"), 1))
    return gaps.select("source", F.date_add("follows", 1).alias("first_day"), F.date_sub(until, 1).alias("last_day"), "n_failed", "codes") \
        .where("first_day <= last_day") \
        .select("source", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).alias("n_days"), "n_failed", "codes")
