"""Row selection: outlets, months, categories and ordered previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions.dates import parse_date


def source_filter(df: DataFrame, sources: Sequence[str], column: str = "source") -> DataFrame:
    """Rows whose outlet equals an item of ``sources`` exactly; null never matches.

    The predicate is a plain ``IN`` list, so it reaches the Parquet scan and,
    on a table partitioned by outlet, prunes whole partitions.
    """
    if not sources:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(list(sources)))


def sql_source_query(df: DataFrame, sources: Sequence[str], view: str = "newsdata") -> DataFrame:
    """The same selection as ``source_filter``, stated in SQL over a named view."""
    df.createOrReplaceTempView(view)
    if not sources:
        return df.sparkSession.sql(f"SELECT * FROM {view} WHERE false")
    params = {f"s{i}": s for i, s in enumerate(sources)}
    marks = ", ".join(f":s{i}" for i in range(len(sources)))
    return df.sparkSession.sql(f"SELECT * FROM {view} WHERE source IN ({marks})", args=params)


def month_filter(df: DataFrame, months: Sequence[int] = (11,), year: int | None = None,
                 text: str = "publishedat", date: str = "published_date") -> DataFrame:
    """Rows published in one of ``months`` (of any year, or of ``year``), plus their date."""
    out = df.withColumn(date, parse_date(text))
    cond = F.col(date).isNotNull() & F.month(date).isin(list(months))
    if year is not None:
        cond = cond & (F.year(date) == year)
    return out.where(cond)


def category_assign(articles: DataFrame, categories: DataFrame) -> DataFrame:
    """Each article once for every category listing its outlet (a pair listed twice counts once).

    The category list is a small reference table; adaptive execution
    broadcasts it once its size is known.
    """
    pairs = categories.select("category", "source").where(
        F.col("category").isNotNull() & F.col("source").isNotNull()).distinct()
    return articles.join(pairs, "source", "inner").select("category", *articles.columns)


def preview(df: DataFrame, order_by: Sequence[Column], n: int = 20, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered from 0.

    The limit is a distributed top-n; only ``n`` rows meet in the last step.
    """
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.select((F.row_number().over(w) - 1).cast("int").alias(position), *df.columns)
