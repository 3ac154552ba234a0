"""Inputs shared by the jobs: named tables, cleaning lists, corpus and filled exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.dates import parse_date
from ..functions.text import document_text, token_count
from ..operators.clean import Cleaner, clean_tokens
from ..operators.features import document_id
from ..operators.ordering import forward_fill
from ..sources.store import LATEST_ORDER, latest_versions
from ..sources.tables import read_table

ARTICLE_KEY = ["source", "url"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def cleaner(spark: SparkSession, data_dir: str, tie_break: str = "codepoint") -> Cleaner:
    """The cleaning lists of ``data_dir`` as they are now: lexicon, irregular forms and stop words (both lists)."""
    return Cleaner.from_tables(table(spark, data_dir, "lexicon"), table(spark, data_dir, "lemma_exceptions"),
                               table(spark, data_dir, "stop_words"), tie_break=tie_break)


def headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "headlines")


def with_text(df: DataFrame) -> DataFrame:
    """Adds the document text: title, one space, description."""
    return df.withColumn("text", document_text())


def latest_articles(df: DataFrame) -> DataFrame:
    """The latest version of every (source, url); rows without a url are left out."""
    keyed = df.where(F.col("source").isNotNull() & F.col("url").isNotNull())
    return latest_versions(keyed, ARTICLE_KEY, LATEST_ORDER)


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (category, source) pairs of the outlet catalogue."""
    return table(spark, data_dir, "outlet_categories").select("category", "source") \
        .where(F.col("category").isNotNull() & F.col("source").isNotNull()).distinct()


def category_sources(spark: SparkSession, data_dir: str, category: str) -> list[str]:
    """Outlets listed for one category (a short reference list)."""
    rows = categories(spark, data_dir).where(F.col("category") == category).select("source").collect()
    return sorted(r.source for r in rows)


def corpus(spark: SparkSession, data_dir: str, articles: DataFrame | None = None) -> DataFrame:
    """One cleaned document per article key (latest version).

    Columns: source, url, doc_id, batch_id, publishedat, published_date,
    cleaned_text, tokens, n_tokens. A null text gives an empty document.
    """
    docs = latest_articles(articles if articles is not None else headlines(spark, data_dir))
    docs = clean_tokens(with_text(docs), cleaner(spark, data_dir))
    return docs.select("source", "url", document_id().alias("doc_id"), "batch_id", "publishedat",
                       parse_date("publishedat").alias("published_date"), "cleaned_text", "tokens",
                       token_count("tokens").alias("n_tokens"))


def export_order() -> list[Column]:
    """Order of an export's rows within its category: id, then the other columns, nulls first."""
    return [F.col(c).asc_nulls_first() for c in ("doc_id", "probs", "publishedat", "source")]


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "doc_topic_exports")


def filled_exports(spark: SparkSession, data_dir: str, row_index: str | None = None,
                   category: str | None = None) -> DataFrame:
    """The document-topic export with null timestamps and outlets filled from the row above.

    Gaps fill within a category only, so a given ``category`` is selected
    first and the other categories are never read past the scan.
    """
    df = exports(spark, data_dir)
    if category is not None:
        df = df.where(F.col("category") == category)
    return forward_fill(df, ["publishedat", "source"], export_order(), ["category"], with_row_index=row_index)
