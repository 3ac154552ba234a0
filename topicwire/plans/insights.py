"""Jobs that read more out of headlines and topics: rising words, words of chart points, and how good and steady topics are."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators import words
from ..operators.matching import match_topics
from ..operators.topics import DEFAULT_SEED, fit_topics, infer_topics, perplexity
from ..session import checkpoint_root
from .common import categories, corpus, headlines, latest_articles
from .models import KEY, category_topic_terms, for_each_category
from .reports import NOVEMBER, explode_terms


def rising_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per date, the ``n`` words that are in clearly more headlines than in the week before: breaking stories."""
    checkpoint_root(spark)
    docs = corpus(spark, data_dir).select("published_date", "tokens").checkpoint()  # cleaned once for both counts
    return words.rising_words(docs, n).select("published_date", F.col("rank").cast("int").alias("rank"), "word", "n_docs", "day_share", "week_share", "rise")


def _category_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned documents of each category's outlets, stored once for all that reads them."""
    checkpoint_root(spark)
    return corpus(spark, data_dir).join(categories(spark, data_dir), "source").select("category", "published_date", "source", "tokens").checkpoint()


def trend_point_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The words behind each point of the November trend charts: what an outlet wrote about that day."""
    in_month = F.coalesce(F.month("published_date").isin(list(NOVEMBER)), F.lit(False))
    return words.point_words(_category_documents(spark, data_dir), in_month, n) \
        .select("category", "published_date", "source", F.col("rank").cast("int").alias("rank"), "word", "count", "score")


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the words of each exported topic occur together in the category's stored headlines."""
    return words.topic_coherence(explode_terms(spark, data_dir), _category_documents(spark, data_dir))


def topic_continuity(spark: SparkSession, data_dir: str, n: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each topic of newly fitted models with the exported topic that it continues, so that trend lines go on after a refit."""
    def lists(terms: DataFrame) -> DataFrame:
        return terms.groupBy("category", "topic_id").agg(F.array_sort(F.collect_list(F.struct("rank", "word")))["word"].alias("words"))

    new = lists(category_topic_terms(spark, data_dir, n, seed)).checkpoint()
    return match_topics(new, lists(explode_terms(spark, data_dir))).select("category", "topic_id", "words", "earlier_topic_id", "shared_words")


def topic_headlines(spark: SparkSession, data_dir: str, n: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """The ``n`` headlines that belong most clearly to each topic of each category's model, so that people can name it.

    Only documents with a vocabulary term count; ties go by source and url.
    """
    def heaviest(name: str, docs: DataFrame) -> DataFrame:
        tm = fit_topics(docs, KEY, seed=seed)
        try:
            weights = infer_topics(tm).where(F.exists("weights", lambda w: w > 0))
            order = Window.partitionBy("topic_id").orderBy(F.desc("weight"), *KEY)  # each task passes on its own first n
            return weights.select(*KEY, F.posexplode("weights").alias("topic_id", "weight")).withColumn("rank", F.row_number().over(order)) \
                .where(F.col("rank") <= n).select(F.lit(name).alias("category"), "topic_id", "rank", *KEY, "weight").checkpoint()
        finally:
            tm.release()

    found = for_each_category(spark, data_dir, heaviest, "category string, topic_id int, rank int, source string, url string, weight double")
    # A few headlines per topic: every task gets them, and the others' articles aren't moved.
    titles = latest_articles(headlines(spark, data_dir).join(F.broadcast(found.select(*KEY)), KEY, "left_semi")).select(*KEY, "title")
    return found.join(titles, KEY).select("category", "topic_id", "rank", *KEY, "title", "weight")


def topic_number_search(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc),
                        numbers: Sequence[int] = (5, 10, 20), seed: int = DEFAULT_SEED) -> DataFrame:
    """How well models with different numbers of topics predict the headlines fetched from ``cutoff`` on.

    Each category's vocabulary, weights and models come from earlier headlines alone. ``best`` marks
    the number with the lowest perplexity. Categories without either part have no row.
    """
    fetched = latest_articles(headlines(spark, data_dir)).select(*KEY, "fetched_at")

    def search(name: str, docs: DataFrame) -> DataFrame | None:
        docs = docs.join(fetched, KEY).checkpoint()
        early = F.col("fetched_at") < F.lit(cutoff)
        found = []
        for k in sorted(numbers):
            tm = fit_topics(docs.where(early), KEY, seed=seed, k=k)
            try:
                n_train = tm.corpus.where(F.size("tokens") > 0).count()
                n_heldout, n_tokens, value = perplexity(tm, docs.where(~early))
            finally:
                tm.release()
            if n_train and n_tokens:
                found.append((name, k, n_train, n_heldout, n_tokens, value))
        return spark.createDataFrame(found, "category string, k int, n_train long, n_heldout long, n_tokens long, perplexity double")

    found = for_each_category(spark, data_dir, search, "category string, k int, n_train long, n_heldout long, n_tokens long, perplexity double")
    order = Window.partitionBy("category").orderBy("perplexity", "k")
    return found.withColumn("best", F.row_number().over(order) == 1)
