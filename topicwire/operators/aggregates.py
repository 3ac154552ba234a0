"""Report aggregates over topic weights, topic terms and stored articles.

All of them are hash aggregations with a partial step before the shuffle,
so a hot outlet or date sends one partial row per task, not its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.weights import dominant_topic


def topic_trend(long: DataFrame, by: Sequence[str] = ("category", "published_date", "source"),
                topics: Sequence[int] | None = None) -> DataFrame:
    """Sum, not mean, of each topic's weight per ``by`` group and topic."""
    if topics is not None:
        long = long.where(F.col("topic").isin(list(topics)))
    return long.groupBy(*by, "topic").agg(F.sum("weight").alias("weight"))


def word_cloud(pairs: DataFrame, by: Sequence[str] = ("category", "topic_id")) -> DataFrame:
    """Summed score and pair count per ``by`` group and word (exact word match)."""
    return pairs.groupBy(*by, "word").agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("n_pairs"))


def word_scores(pairs: DataFrame, topics: Sequence[int] | None = None, topic: str = "topic_id") -> DataFrame:
    """Summed score per word over the chosen topics, with the number of topics listing it."""
    if topics is not None:
        pairs = pairs.where(F.col(topic).isin(list(topics)))
    return pairs.groupBy("word").agg(F.sum("score").alias("score"),
                                     F.count_distinct(topic).alias("n_topics"))


def document_counts(df: DataFrame, by: Sequence[str] = ("category", "source"), doc: str = "doc_id") -> DataFrame:
    """Row count and distinct non-null document count per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(doc).alias("n_docs"))


def topic_measures(long: DataFrame, by: Sequence[str] = ("category", "source")) -> DataFrame:
    """Total and peak weight of each topic per group."""
    return long.groupBy(*by, "topic").agg(F.sum("weight").alias("total"), F.max("weight").alias("peak"))


def dimension_members(df: DataFrame, date: str = "published_date", by: str = "category",
                      member: str = "source") -> DataFrame:
    """Every (month, day, member) a selection can offer within each group.

    Months and days are taken separately; per group there are at most 12 and
    31 of them, so the crossing is an equi-join on the group whose one side is
    bounded by 372 rows per group.
    """
    dated = df.where(F.col(date).isNotNull())
    months = dated.select(by, F.month(date).alias("month")).distinct()
    days = dated.select(by, F.dayofmonth(date).alias("day")).distinct()
    members = df.where(F.col(member).isNotNull()).select(by, member).distinct()
    calendar = months.join(days, by)
    return calendar.join(members, by).select(by, "month", "day", member)


def top_sources(long: DataFrame, n: int = 1, by: Sequence[str] = ("category", "topic"),
                member: str = "source") -> DataFrame:
    """The ``n`` members with the largest summed weight per group, ties by member.

    The rank filter is pushed below the window's shuffle as a per-task limit.
    """
    totals = long.where(F.col(member).isNotNull()).groupBy(*by, member).agg(F.sum("weight").alias("weight"))
    w = Window.partitionBy(*by).orderBy(F.col("weight").desc(), F.col(member).asc())
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n) \
        .select(*by, F.col("rank").cast("int").alias("rank"), member, "weight")


def dominant_topic_share(df: DataFrame, weights: str = "weights",
                         by: Sequence[str] = ("category", "source")) -> DataFrame:
    """Documents each topic dominates per group, and their share of the group's kept rows."""
    kept = df.select(*by, dominant_topic(weights).alias("dominant_topic")) \
        .where(F.col("dominant_topic").isNotNull() & F.col(by[-1]).isNotNull())
    counts = kept.groupBy(*by, "dominant_topic").agg(F.count(F.lit(1)).alias("n_docs"))
    total = F.sum("n_docs").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.col("n_docs") / total)


def daily_counts(df: DataFrame, date: str = "published_date") -> DataFrame:
    """Rows, distinct non-null urls and distinct runs per outlet and day."""
    return df.groupBy("source", date).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("url").alias("n_articles"),
        F.count_distinct("batch_id").alias("n_batches"),
    )


def approx_distinct_terms(df: DataFrame, tokens: str = "tokens", rsd: float = 0.01) -> DataFrame:
    """Rows and an estimate of distinct tokens per outlet (HyperLogLog++, ``rsd`` error).

    One pass: each row is exploded with its positions (an empty list gives
    one row without a term), rows are counted at position 0 and the terms go
    into a sketch. Sketches merge across tasks, so a large outlet costs one
    sketch per task rather than a shuffle of its tokens.
    """
    exploded = df.select("source", F.posexplode_outer(tokens).alias("pos", "term"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.groupBy("source").agg(
        F.count_if(first).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("term", rsd).cast("bigint").alias("distinct_terms"),
    )


def source_set(named: dict[str, DataFrame], column: str = "source") -> DataFrame:
    """Distinct member values over several tables, with a flag per table telling where each occurs."""
    flags = list(named)
    parts = [df.select(F.col(column).alias("source"), *[F.lit(k == name).alias(k) for k in flags])
             .where(F.col("source").isNotNull()).distinct() for name, df in named.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("source").agg(*[F.max(k).alias(k) for k in flags])
