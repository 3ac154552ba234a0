"""Article stores on Parquet: an append-only table and a keyed store.

Parquet has no in-place merge, so the keyed store never rewrites what it
has stored. Each merge appends the batch's rows; reading resolves every key
to its latest version with one aggregation. Resolution takes the maximum of
a struct, which Spark aggregates partially before the shuffle, so a key
fetched very many times costs one row per task. Applying a batch twice, or
batches out of order, gives the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ..schemas import HEADLINES

ARTICLE_COLUMNS = [f.name for f in HEADLINES.fields]

#: Types of every column a store may hold: the article table plus the feed position.
KNOWN_FIELDS = {f.name: f for f in HEADLINES.fields} | {
    "response_id": T.StructField("response_id", T.LongType()),
    "position": T.StructField("position", T.IntegerType()),
}

#: Order deciding which version of an article is the latest.
LATEST_ORDER = ["batch_id", "fetched_at", "title", "description", "author", "publishedat", "urltoimage"]


def to_folder(column: str) -> Column:
    """A text as partition value: an empty one, which folders can't name, becomes ``~``.

    Texts of tildes only get one more, so every value reads back unchanged.
    """
    return F.when(F.col(column).rlike("^~*$"), F.concat(column, F.lit("~"))).otherwise(F.col(column))


def from_folder(column: str) -> Column:
    """The text that ``to_folder`` was given."""
    return F.when(F.col(column).rlike("^~+$"), F.expr(f"substr(`{column}`, 2)")).otherwise(F.col(column))


class ArticleStore:
    """An append-only article table, partitioned by outlet."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str] = ARTICLE_COLUMNS,
                 partition_by: str = "source"):
        self.spark, self.path, self.columns, self.partition_by = spark, path, list(columns), partition_by

    def append(self, rows: DataFrame) -> None:
        """Adds rows; rows already stored are never touched.

        Rows are dealt by outlet first, so small outlets get one file each and only a
        large one is split.
        """
        rows = rows.select(*self.columns).withColumn(self.partition_by, to_folder(self.partition_by))
        rows.hint("rebalance", self.partition_by).write.mode("append").partitionBy(self.partition_by).parquet(self.path)

    def schema(self) -> T.StructType:
        """Declared types of the stored columns, so folder names are never type-guessed."""
        return T.StructType([KNOWN_FIELDS[c] for c in self.columns])

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The whole table, columns in declared order; the outlet comes from the folder names.

        A store nothing was ever appended to reads as an empty table.
        """
        df = read_or_empty(self.spark, self.path, schema or self.schema())
        return df.select(*self.columns).withColumn(self.partition_by, from_folder(self.partition_by))


class KeyedArticleStore:
    """Articles keyed by ``key``; a later version of a key replaces the earlier one on read."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ("source", "url"),
                 order: Sequence[str] = LATEST_ORDER, columns: Sequence[str] = ARTICLE_COLUMNS):
        self.key, self.order = list(key), list(order)
        self.store = ArticleStore(spark, path, columns)

    def merge(self, batch: DataFrame) -> int:
        """Merges one or more collection runs; returns the number of rows rejected for a null key."""
        missing = F.lit(False)
        for k in self.key:
            missing = missing | F.col(k).isNull()
        rejected = batch.where(missing).count()
        self.store.append(batch.where(~missing))
        return rejected

    def latest(self, schema: T.StructType | None = None) -> DataFrame:
        """One row per key: the version greatest in ``order`` (nulls lowest); exact repeats are one row."""
        return latest_versions(self.store.read(schema), self.key, self.order)

    def compact(self, new_path: str) -> "KeyedArticleStore":
        """Writes only the latest version of every key to ``new_path`` and returns that store.

        Reads resolve over every stored version, so a long-lived store is
        compacted from time to time. The old store is left untouched, so
        readers still using it are unaffected.
        """
        compacted = KeyedArticleStore(self.store.spark, new_path, self.key, self.order, self.store.columns)
        compacted.store.append(self.latest())
        return compacted


class CompactingArticleStore:
    """A keyed store that keeps each merged collection run by itself and can replace its own files at once.

    All versions lie in the folder that is current. ``compact`` writes the latest versions to a
    new folder and then appends one row to a small log, from which on the new folder is the current one.
    A compaction that stops before that row leaves the store as it was. Earlier folders stay
    for readers that still use them; whoever runs the store removes them. One process
    writes at a time.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ("source", "url"), order: Sequence[str] = LATEST_ORDER,
                 columns: Sequence[str] = ARTICLE_COLUMNS):
        self.spark, self.path, self.key, self.order, self.columns = spark, path, list(key), list(order), list(columns)

    def _switches(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/current", "number long, folder string")

    def current(self) -> tuple[int, str]:
        """How often the store was compacted, and the folder that holds its versions."""
        last = self._switches().agg(F.max(F.struct("number", "folder")).alias("last")).first().last
        number, folder = last or (0, "versions-0")
        return number, f"{self.path}/{folder}"

    def versions(self) -> DataFrame:
        """All rows in the current folder."""
        schema = T.StructType([KNOWN_FIELDS[c] for c in self.columns])
        return read_or_empty(self.spark, self.current()[1], schema, recursiveFileLookup="true")

    def merge(self, runs: DataFrame) -> None:
        """Adds collection runs; rows without a full key are left out. A repeated or late run changes nothing newer.

        Each run gets files in a folder of its own, as if it were merged alone, but one job writes all
        runs given: a job for each would take longer than its few rows.
        """
        runs.dropna(subset=[*self.key, "batch_id"]).select(*self.columns, F.col("batch_id").alias("run")).hint("rebalance", "run") \
            .write.mode("append").partitionBy("run").parquet(self.current()[1])

    def latest(self) -> DataFrame:
        """One row per key: the version greatest in the store's order."""
        return latest_versions(self.versions(), self.key, self.order)

    def compact(self) -> None:
        """Drops all superseded versions from the current files."""
        number, folder = self.current()[0] + 1, f"versions-{uuid.uuid4().hex[:12]}"
        self.latest().write.parquet(f"{self.path}/{folder}")
        self._switch(number, folder)

    def _switch(self, number: int, folder: str) -> None:
        row = self.spark.createDataFrame([(number, folder)], "number long, folder string")
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/current")


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, **options: str) -> DataFrame:
    """A Parquet folder, or an empty table if nothing was written there yet."""
    try:
        return spark.read.options(**options).schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def latest_versions(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keeps, for every key, the row greatest in ``order`` and then in all other columns."""
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("__best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"__best.{c}").alias(c) for c in [*order, *rest]]) \
        .select(*df.columns)
