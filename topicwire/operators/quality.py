"""Checks of stored articles before modelling.

Identical rows are grouped first, with a partial aggregation before the
shuffle, so a row repeated very many times is one group carrying a count
rather than many rows meeting in one task. Problems are then judged once
per distinct row and weighted by its number of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.dates import parse_date

def check_articles(articles: DataFrame, outlets: DataFrame) -> DataFrame:
    """Distinct rows with their copy count ``n`` and the problems every copy has.

    Columns: the article columns, ``n``, ``problems`` (array, without
    ``exact_repeat``, which concerns all copies but the first).
    """
    cols = articles.columns
    grouped = articles.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    known = outlets.select("source").where(F.col("source").isNotNull()).distinct() \
        .withColumn("__known", F.lit(True))
    flagged = grouped.join(known, "source", "left")
    problems = F.filter(F.array(
        F.when(F.col("url").isNull(), F.lit("null_url")),
        F.when(F.col("title").isNull() | F.col("description").isNull(), F.lit("null_text")),
        F.when(parse_date("publishedat").isNull(), F.lit("bad_date")),
        F.when(F.col("__known").isNull(), F.lit("unknown_source")),
    ), lambda p: p.isNotNull())
    return flagged.select(*cols, "n", problems.alias("problems"))


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Rows with any problem, as (row, problems, copies): the first copy and the repeats apart."""
    cols = [c for c in checked.columns if c not in ("n", "problems")]
    first = checked.where(F.size("problems") > 0).select(*cols, "problems", F.lit(1).cast("bigint").alias("copies"))
    repeats = checked.where(F.col("n") > 1).select(
        *cols, F.concat("problems", F.array(F.lit("exact_repeat"))).alias("problems"),
        (F.col("n") - 1).alias("copies"))
    return first.unionByName(repeats)


def clean_rows(checked: DataFrame) -> DataFrame:
    """The first copy of every distinct row without a problem."""
    cols = [c for c in checked.columns if c not in ("n", "problems")]
    return checked.where(F.size("problems") == 0).select(*cols)


def problem_counts(checked: DataFrame) -> DataFrame:
    """Rows with each problem per outlet: ``source``, ``problem``, ``n_rows``."""
    base = checked.select("source", F.explode("problems").alias("problem"), F.col("n").alias("k"))
    reps = checked.where(F.col("n") > 1).select("source", F.lit("exact_repeat").alias("problem"),
                                               (F.col("n") - 1).alias("k"))
    return base.unionByName(reps).groupBy("source", "problem").agg(F.sum("k").cast("bigint").alias("n_rows"))
