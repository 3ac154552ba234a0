"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named table of ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def article_scan(spark: SparkSession, path: str, fmt: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    """The whole stored article table with its declared column order and types.

    Any Spark source works; filters and projections applied later reach the
    scan through Catalyst.
    """
    from ..schemas import HEADLINES
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt != "parquet":
        reader = reader.schema(HEADLINES)
    df = reader.load(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in HEADLINES.fields])
