"""What words tell about headlines and topics: rising words, the words of a chart point, topic coherence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _ranked(df: DataFrame, by: Sequence[str], score: str, n: int) -> DataFrame:
    """The ``n`` highest scores of each group, ranked from 1; ties by word."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), "word")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def rising_words(docs: DataFrame, n: int = 20, days: int = 7) -> DataFrame:
    """Per date, the words whose share of documents rose most over that of the ``days`` before.

    ``docs`` has ``published_date`` and ``tokens``. A date counts if there are documents on it and
    within the days before. Each date's counts are handed on to the dates that follow,
    so no task reads a word's or a date's whole history.
    """
    docs = docs.where(F.col("published_date").isNotNull())
    ahead = F.sequence(F.lit(0), F.lit(days))

    def counts(rows: DataFrame, *keys: str) -> DataFrame:
        """Documents of each date, and those of the days before, for every date that either falls on."""
        daily = rows.groupBy("published_date", *keys).agg(F.count("*").alias("n"))
        daily = daily.select(*keys, "published_date", "n", F.explode(ahead).alias("later"))
        on_day = F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0))
        return daily.groupBy(F.date_add("published_date", F.col("later")).alias("published_date"), *keys) \
            .agg(on_day.alias("n_docs"), (F.sum("n") - on_day).alias("before"))

    dates = counts(docs.select("published_date")).where("n_docs > 0 and before > 0") \
        .select("published_date", F.col("n_docs").alias("all_docs"), F.col("before").alias("all_before"))
    words = counts(docs.select("published_date", F.explode(F.array_distinct("tokens")).alias("word")), "word")
    shares = words.where("n_docs > 0").join(dates, "published_date") \
        .withColumns({"day_share": F.col("n_docs") / F.col("all_docs"), "week_share": F.col("before") / F.col("all_before")}) \
        .withColumn("rise", F.round(F.col("day_share") - F.col("week_share"), 9))
    return _ranked(shares.where("rise > 0"), ["published_date"], "rise", n)


def point_words(docs: DataFrame, in_point: Column, n: int = 10) -> DataFrame:
    """The words that set each chart point (category, published_date, source) apart from its category.

    ``docs`` has one row per category and document with its ``tokens``; ``in_point`` picks those
    that belong to points. A word's occurrences in the point are weighted by how few
    of all the category's documents hold it.
    """
    totals = docs.groupBy("category").agg(F.count("*").alias("all_docs"))
    words = docs.where(in_point).select("category", "published_date", "source", F.explode("tokens").alias("word"))
    words = words.groupBy("category", "published_date", "source", "word").agg(F.count("*").alias("count"))
    found = docs.select("category", F.explode(F.array_distinct("tokens")).alias("word")).groupBy("category", "word").agg(F.count("*").alias("df"))
    rarity = F.log((F.col("all_docs") + 1) / (F.col("df") + 1))
    scored = words.join(found, ["category", "word"]).join(totals, "category").withColumn("score", F.round(F.col("count") * rarity, 6))
    return _ranked(scored, ["category", "published_date", "source"], "score", n)


def topic_coherence(topics: DataFrame, docs: DataFrame) -> DataFrame:
    """How often the words of each topic occur together in the documents of its category.

    ``topics`` has category, topic_id, rank and word; ``docs`` category and ``tokens``. Only pairs
    within one topic's short list are counted, so their number follows the matches in a document
    and not the vocabulary. The mean over pairs is of ln((D(v, w) + 1) / D(v)), v being the heavier word.
    """
    key = ["category", "topic_id"]
    words = topics.groupBy(*key, "word").agg(F.min("rank").alias("rank"))
    docs = docs.withColumn("doc", F.monotonically_increasing_id())  # before the words are taken apart
    tokens = docs.select("category", "doc", F.explode(F.array_distinct("tokens")).alias("word"))
    held = tokens.join(F.broadcast(words), ["category", "word"]).groupBy(*key, "doc").agg(F.array_sort(F.collect_list("rank")).alias("ranks"))
    # Each word is also paired with itself, which counts its own documents.
    pairs = F.flatten(F.transform("ranks", lambda v: F.transform(F.filter("ranks", lambda w: w >= v), lambda w: F.struct(v.alias("v"), w.alias("w")))))
    together = held.select(*key, F.inline(pairs)).groupBy(*key, "v", "w").agg(F.count("*").alias("n")) \
        .groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct(F.struct("v", "w"), "n"))).alias("held"))

    def documents(v: Column, w: Column) -> Column:
        return F.try_element_at("held", F.struct(v.alias("v"), w.alias("w")))

    found = F.array_sort(F.array_distinct(F.map_keys("held")["v"]))
    logs = F.flatten(F.transform("found", lambda v: F.transform(F.filter("found", lambda w: w > v), lambda w: F.log(
        (F.coalesce(documents(v, w), F.lit(0)) + 1) / documents(v, v)))))
    means = together.withColumn("found", found).withColumn("logs", logs) \
        .select(*key, F.size("found").alias("n_found"), F.aggregate("logs", F.lit(0.0), lambda a, b: a + b).alias("total"), F.size("logs").alias("n_pairs"))
    return words.groupBy(*key).agg(F.count("*").cast("int").alias("n_words")).join(means, key, "left") \
        .select(*key, "n_words", F.coalesce("n_found", F.lit(0)).alias("n_found"), F.when(F.col("n_pairs") > 0, F.col("total") / F.col("n_pairs")).alias("coherence"))
