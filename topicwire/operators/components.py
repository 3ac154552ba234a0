"""Connected components of links that are only held as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import stored


SALTS = 64  # parts in which the links of one id are dealt to tasks


def _with_least(links: DataFrame) -> DataFrame:
    """The links ``id``-``to``, each with ``_least``, the smallest ``to`` of its id.

    An id may have a large share of all links. They are dealt in parts, and only the
    parts' smallest values meet.
    """
    links = links.withColumn("_part", F.pmod(F.xxhash64("to"), F.lit(SALTS)))
    parts = links.groupBy("id", "_part").agg(F.min("to").alias("_least"))
    least = parts.groupBy("id").agg(F.min("_least").alias("_least"))
    return links.join(parts.select("id", "_part").join(least, "id"), ["id", "_part"]).drop("_part")


def connected(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable over the links ``a``-``b``.

    Only ids that reach a smaller one have a row. Each round joins every id's larger
    neighbours to its smallest one, then its smaller neighbours likewise. Both steps
    keep components as they are and halve long chains, until every id hangs on the
    smallest of its component.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to"))
    while True:
        larger = _with_least(links.union(links.select("to", "id"))).where("to > id")
        larger = larger.select(F.col("to").alias("id"), F.least("_least", "id").alias("to")).distinct()
        smaller = _with_least(larger).select(F.explode(F.array(F.struct("id", F.col("_least").alias("to")),
                                                               F.struct(F.col("to").alias("id"), F.col("_least").alias("to")))).alias("_link"))
        links = stored(smaller.select("_link.*").where("id <> to").distinct(), "links")
        ends = links.select("id", F.lit(1).alias("_up")).union(links.select("to", F.lit(0)))
        chained = ends.groupBy("id").agg(F.sum("_up").alias("_up"), F.count("*").alias("_all")).where("_up > 1 or _up = 1 and _all > 1")
        if chained.isEmpty():  # every id has one link, to an id that has none
            return links.withColumnRenamed("to", "component_id")
