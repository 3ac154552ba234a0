"""Streaming jobs over a landing folder of feed responses.

The feed-response table of the data folder serves as the landing place
(a file or a folder of files). Each job runs twice with one checkpoint,
the second run standing for a restart, which must add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path, work_path
from ..streaming.ingest import ingest_feed_stream as ingest, read_ingested, read_upserted, stream_upsert

from ..streaming.trend import TopicTrend
from .common import categories, cleaner
from .models import store_category_models


def ingest_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses streamed into a new article table, then a restart; the table read back."""
    root = work_path(spark, "stream-ingest")
    for _ in range(2):
        ingest(spark, table_path(data_dir, "feed_responses"), f"{root}/articles", f"{root}/checkpoint")
    return read_ingested(spark, f"{root}/articles")


def stream_upsert_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses streamed into a keyed store, then a restart; the latest version per key."""
    root = work_path(spark, "stream-upsert")
    for _ in range(2):
        stream_upsert(spark, table_path(data_dir, "feed_responses"), f"{root}/store", f"{root}/checkpoint")
    return read_upserted(spark, f"{root}/store").select(
        "source", "url", "author", "title", "description", "urltoimage", "publishedat", "batch_id",
        "fetched_at", "response_id")


def live_topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily topic trend of landed headlines, scored with models that were fitted once on the stored ones.

    A second run with the same checkpoint stands for a restart, which must add nothing.
    """
    root = work_path(spark, "live-trend")
    fitted = store_category_models(spark, data_dir, f"{root}/models")
    trend = TopicTrend(spark, f"{root}/trend", fitted, categories(spark, data_dir), cleaner(spark, data_dir))
    for _ in range(2):
        trend.update(table_path(data_dir, "feed_responses"))
    return trend.read()


# DuckDB statements stating what the jobs above return, over the tables as views of the same names.

#: Every article of every landed response, each exactly once.
INGEST_FEED_STREAM_SQL = """
WITH u AS (SELECT response_id, batch_id, fetched_at, source, unnest(articles) AS a,
                  unnest(range(len(articles))) AS position FROM feed_responses)
SELECT response_id, CAST(position AS INTEGER) AS position, batch_id, fetched_at, source, a.author AS author,
  a.title AS title, a.description AS description, a.url AS url, a.urlToImage AS urltoimage,
  a.publishedAt AS publishedat
FROM u
"""

#: The latest landed version of every (source, url) with a url.
STREAM_UPSERT_HEADLINES_SQL = f"""
SELECT source, url, author, title, description, urltoimage, publishedat, batch_id, fetched_at, response_id
FROM ({INGEST_FEED_STREAM_SQL}) WHERE url IS NOT NULL AND source IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, url ORDER BY batch_id DESC, fetched_at DESC, response_id DESC,
                           position DESC) = 1
"""
