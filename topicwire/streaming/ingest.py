"""Landed feed responses as a stream into the article table.

A run processes every response landed since the last committed one and
stops (``availableNow``), which suits a collector that lands files on a
schedule. The checkpoint records which files were committed, so a restart
reads only responses not yet stored.

* ``ingest_feed_stream`` appends article rows through the Parquet file
  sink, whose commit log makes every row land exactly once.
* ``stream_upsert`` merges each micro-batch into a keyed store. A replayed
  micro-batch appends the same versions again, which the latest-version
  read resolves to the same rows, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import FEED_RESPONSE
from ..sources.feeds import FEED_ROW_COLUMNS, flatten_feed
from ..sources.store import ArticleStore, KeyedArticleStore, latest_versions, to_folder

#: Version order of the streaming keyed store: run, fetch time, then the response and position.
STREAM_ORDER = ["batch_id", "fetched_at", "response_id", "position"]
UPSERT_COLUMNS = ["source", "url", "author", "title", "description", "urltoimage", "publishedat", "batch_id",
                  "fetched_at", "response_id", "position"]


def landed_stream(spark: SparkSession, landing: str, fmt: str = "parquet", pattern: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed responses landing anywhere below ``landing`` as a stream, with the declared schema.

    Landings may sit in sub-folders (one per collection run, say); files are
    looked up recursively and ``pattern`` picks them by file name. A file's age
    never matters: copies may keep an old modification time.
    """
    reader = spark.readStream.schema(FEED_RESPONSE).format(fmt).option("recursiveFileLookup", "true") \
        .option("maxFileAge", "36500d")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def ingest_feed_stream(spark: SparkSession, landing: str, article_table: str, checkpoint: str,
                       fmt: str = "parquet", pattern: str | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Appends the articles of newly landed responses to ``article_table``, partitioned by outlet.

    ``max_files_per_trigger`` bounds each micro-batch; a run still processes
    everything landed before it started.
    """
    rows = flatten_feed(landed_stream(spark, landing, fmt, pattern, max_files_per_trigger)) \
        .withColumn("source", to_folder("source"))
    query = (rows.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).partitionBy("source")
             .trigger(availableNow=True).start(article_table))
    query.awaitTermination()


def read_ingested(spark: SparkSession, article_table: str) -> DataFrame:
    """The article table written by ``ingest_feed_stream`` (committed files only)."""
    return ArticleStore(spark, article_table, columns=FEED_ROW_COLUMNS).read()


def stream_upsert(spark: SparkSession, landing: str, store_path: str, checkpoint: str,
                  fmt: str = "parquet", pattern: str | None = None,
                  max_files_per_trigger: int | None = None) -> None:
    """Merges the articles of newly landed responses into a keyed store on (source, url).

    Each micro-batch is reduced to its latest version per key before it is
    appended, so the store grows by at most one row per key and batch.
    """
    store = KeyedArticleStore(spark, store_path, order=STREAM_ORDER, columns=UPSERT_COLUMNS)

    def merge(batch: DataFrame, _epoch: int) -> None:
        rows = batch.select(*UPSERT_COLUMNS)
        keyed = rows.where(rows.source.isNotNull() & rows.url.isNotNull())
        store.store.append(latest_versions(keyed, store.key, store.order))

    rows = flatten_feed(landed_stream(spark, landing, fmt, pattern, max_files_per_trigger))
    query = (rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_upserted(spark: SparkSession, store_path: str) -> DataFrame:
    """The keyed store written by ``stream_upsert``: one latest row per (source, url)."""
    return KeyedArticleStore(spark, store_path, order=STREAM_ORDER, columns=UPSERT_COLUMNS).latest()
