"""Landed feed responses: reading them and flattening them into article rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schemas import FEED_RESPONSE

#: Columns of a flattened feed article, in output order.
FEED_ROW_COLUMNS = ["response_id", "position", "batch_id", "fetched_at", "source", "author", "title",
                    "description", "url", "urltoimage", "publishedat"]


def read_landed(spark: SparkSession, landing: str, fmt: str = "parquet") -> DataFrame:
    """Landed feed responses under ``landing``, read with the declared response schema."""
    return spark.read.schema(FEED_RESPONSE).format(fmt).load(landing)


def flatten_feed(responses: DataFrame) -> DataFrame:
    """One row per article of each response, with the response's outlet, run and fetch time.

    A null or empty article list gives no row; nothing is deduplicated,
    trimmed or re-cased. ``position`` is the article's 0-based index.
    """
    return responses.select(
        "response_id", "batch_id", "fetched_at", "source",
        F.posexplode("articles").alias("position", "a"),
    ).select(
        "response_id", F.col("position").cast("int").alias("position"), "batch_id", "fetched_at", "source",
        F.col("a.author").alias("author"), F.col("a.title").alias("title"),
        F.col("a.description").alias("description"), F.col("a.url").alias("url"),
        F.col("a.urlToImage").alias("urltoimage"), F.col("a.publishedAt").alias("publishedat"),
    )


def collect_headlines(spark: SparkSession, landing: str, article_table: str, fmt: str = "parquet") -> DataFrame:
    """Flattens every landed response under ``landing`` and appends the articles to ``article_table``.

    Rows are stored partitioned by outlet and keep their collection run
    (``batch_id``). Returns the article table as read back afterwards.
    """
    from .store import ArticleStore
    store = ArticleStore(spark, article_table, columns=FEED_ROW_COLUMNS)
    store.append(flatten_feed(read_landed(spark, landing, fmt)))
    return store.read()
