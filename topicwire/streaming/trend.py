"""Daily topic trends of newly landed headlines, scored with stored models as they arrive.

Each micro-batch scores the articles it brings and appends them to a store of scored
versions. Then it counts anew only the groups (category, day, outlet) that those
articles belong to, or belonged to in an earlier version, and appends the totals under
the batch's number. Reading takes each group's last totals. A replayed batch appends
the same again, and a late older version changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.dates import parse_date
from ..functions.text import document_text
from ..operators.clean import Cleaner, clean_tokens
from ..operators.topics import N_TOPICS, infer_topics, load_model
from ..sources.feeds import flatten_feed
from ..sources.store import read_or_empty, latest_versions
from .ingest import STREAM_ORDER, landed_stream

KEY = ["category", "source", "url"]
GROUP = ["category", "published_date", "source"]
SCORED = "category string, source string, url string, batch_id long, fetched_at timestamp, response_id long, position int, " \
         "published_date date, weights array<double>"
TOTALS = "category string, published_date date, source string, n_docs long, n_scored long, weights array<double>, epoch long"


class TopicTrend:
    """The stored trend below ``path``, kept up to date from responses that land in a folder.

    ``models`` names the folder of each category's stored model, or None for a category whose
    documents had no terms. ``members`` has the outlets of each category (category, source).
    """

    def __init__(self, spark: SparkSession, path: str, models: Mapping[str, str | None], members: DataFrame, cleaner: Cleaner):
        self.spark, self.path, self.members, self.cleaner = spark, path, members, cleaner
        self.models = {name: folder and load_model(spark, folder) for name, folder in models.items()}

    def update(self, landing: str, max_files_per_trigger: int | None = None) -> None:
        """Processes all responses landed since the last run, and stops."""
        rows = flatten_feed(landed_stream(self.spark, landing, max_files_per_trigger=max_files_per_trigger))
        rows.writeStream.foreachBatch(self._add).option("checkpointLocation", f"{self.path}/checkpoint") \
            .trigger(availableNow=True).start().awaitTermination()

    def _score(self, articles: DataFrame) -> DataFrame:
        """Each article's topic weights in each category of its outlet."""
        docs = clean_tokens(articles.withColumn("text", document_text()), self.cleaner).withColumn("published_date", parse_date("publishedat"))
        docs = docs.join(self.members, "source").select(*KEY, *STREAM_ORDER, "published_date", "tokens").checkpoint()
        scored = docs.limit(0).select(*KEY, *STREAM_ORDER, "published_date", F.lit(None).cast("array<double>").alias("weights"))
        for name, model in self.models.items():
            own = docs.where(F.col("category") == name)
            nothing = F.array_repeat(F.lit(0.0), N_TOPICS)
            scored = scored.unionByName(infer_topics(model, own) if model else own.drop("tokens").withColumn("weights", nothing))
        return scored

    def _add(self, batch: DataFrame, epoch: int) -> None:
        articles = latest_versions(batch.where("source is not null and url is not null"), ["source", "url"], STREAM_ORDER)
        new = self._score(articles).checkpoint()
        new.write.mode("append").parquet(f"{self.path}/scored")
        versions = read_or_empty(self.spark, f"{self.path}/scored", SCORED)
        groups = versions.join(new.select(KEY), KEY, "left_semi").where("published_date is not null").select(GROUP).distinct()
        members = latest_versions(versions.join(versions.join(groups, GROUP, "left_semi").select(KEY), KEY, "left_semi"), KEY, STREAM_ORDER)
        scored = F.exists("weights", lambda w: w > 0)
        totals = members.groupBy(*GROUP).agg(F.count("*").alias("n_docs"), F.count_if(scored).alias("n_scored"),
                                             F.array(*(F.sum(F.col("weights")[k]) for k in range(N_TOPICS))).alias("weights"))
        # A group whose articles have all moved elsewhere gets a total of 0 documents.
        counted = groups.join(totals, GROUP, "left").select(*GROUP, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_docs", "n_scored")), "weights")
        counted.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("append").parquet(f"{self.path}/totals")

    def read(self) -> DataFrame:
        """One row per category, day, outlet and topic: articles, those with known terms, and their summed weight."""
        last = F.max(F.struct("epoch", "n_docs", "n_scored", "weights")).alias("last")
        totals = read_or_empty(self.spark, f"{self.path}/totals", TOTALS).groupBy(*GROUP).agg(last).where("last.n_docs > 0")
        return totals.select(*GROUP, "last.n_docs", "last.n_scored", F.posexplode("last.weights").alias("topic", "weight")) \
            .select(*GROUP, F.col("topic").cast("int").alias("topic"), "n_docs", "n_scored", "weight")
