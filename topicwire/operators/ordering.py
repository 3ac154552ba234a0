"""Order-dependent steps over a whole table: forward fill and row index.

Both need a global order within each group (an export, say). A window
partitioned only by the group would put a whole group into one task, and one
group may hold a large share of the rows. Instead the rows are cut into
key ranges by a range shuffle; a unique row tag is the last sort key, so
even a run of identical rows is split across ranges. Each range is filled
and numbered on its own, then a small table of per-range results (last
values and row counts, one row per range and group) gives every range its
carry-in from the ranges before it. That small table is joined back; the
adaptive planner broadcasts it once its runtime size is known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..session import checkpoint_root

_SEG = "__seg"
_UID = "__uid"
_RN = "__rn"


def _segments(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
              n: int | None) -> DataFrame:
    spark: SparkSession = df.sparkSession
    if n is None:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.withColumn(_UID, F.monotonically_increasing_id())
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + list(order_by) + [F.col(_UID).asc()]
    ranges = tagged.repartitionByRange(max(1, n), *keys).withColumn(_SEG, F.spark_partition_id())
    checkpoint_root(spark)
    return ranges.checkpoint()  # range limits are sampled, so every branch must read the same ranges


def _local_window(partition_by: Sequence[str], order_by: Sequence[Column]) -> Window:
    return Window.partitionBy(_SEG, *partition_by).orderBy(*order_by, F.col(_UID).asc())


def forward_fill(df: DataFrame, columns: Sequence[str], order_by: Sequence[Column],
                 partition_by: Sequence[str] = (), n_segments: int | None = None,
                 with_row_index: str | None = None) -> DataFrame:
    """Replaces each null in ``columns`` by the last non-null value above it.

    The order is ``order_by`` within each ``partition_by`` group; groups never
    fill each other, and a leading null stays null. Non-null values are never
    replaced. With ``with_row_index`` the 0-based position within the group is
    added under that name as well.
    """
    seg = _segments(df, partition_by, order_by, n_segments)
    w = _local_window(partition_by, order_by)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = seg.select(
        "*",
        *[F.last(c, ignorenulls=True).over(upto).alias(f"__local_{c}") for c in columns],
        F.row_number().over(w).alias(_RN),
    )
    # One row per (range, group): the range's last known values and its size.
    summary = local.groupBy(_SEG, *partition_by).agg(
        *[F.max_by(f"__local_{c}", _RN).alias(f"__last_{c}") for c in columns],
        F.count(F.lit(1)).alias("__n"),
    )
    before = Window.partitionBy(*partition_by).orderBy(_SEG) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        _SEG, *partition_by,
        *[F.last(f"__last_{c}", ignorenulls=True).over(before).alias(f"__carry_{c}") for c in columns],
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
    )
    joined = local.join(carry, [_SEG, *partition_by], "inner")
    out = joined
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"__local_{c}"), F.col(f"__carry_{c}")))
    if with_row_index:
        out = out.withColumn(with_row_index, (F.col("__offset") + F.col(_RN) - 1).cast("bigint"))
    return out.select(*df.columns, *([with_row_index] if with_row_index else []))


def row_index(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = (),
              name: str = "row_index", n_segments: int | None = None) -> DataFrame:
    """Adds a dense 0-based position within each ``partition_by`` group in ``order_by`` order."""
    return forward_fill(df, [], order_by, partition_by, n_segments, with_row_index=name)
