"""Jobs over the stored article table: text cleaning step by step, selections, checks.

Every text job keeps one output row per stored row, repeats included, and
returns the row's source, url and batch_id beside its result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import text as tx
from ..functions.dates import date_parts as parts, parse_date
from ..operators import aggregates as agg
from ..operators.clean import clean_tokens
from ..operators.features import document_id as doc_id_of
from ..operators.select import (category_assign as assign, month_filter as months_of, preview as first_rows,
                                source_filter as by_source, sql_source_query as by_sql)
from ..operators.stem import stem_tokens
from ..schemas import HEADLINES
from .common import cleaner, headlines, table, with_text

ROW = ["source", "url", "batch_id"]
ARTICLE_COLUMNS = HEADLINES.fieldNames()
#: Outlets of the science category, the default selection.
SCIENCE_SOURCES = ["star-chart-news", "lab-notes-weekly"]


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_text(headlines(spark, data_dir))


def document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, one space, description per stored row; null if either is null."""
    return _texts(spark, data_dir).select(*ROW, "publishedat", "text")


def strip_non_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document text with each run of non-word characters made one space."""
    return _texts(spark, data_dir).select(*ROW, tx.strip_non_word("text").alias("result"))


def strip_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous step with ASCII digits deleted."""
    return _texts(spark, data_dir).select(*ROW, tx.strip_digits(tx.strip_non_word("text")).alias("result"))


def lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous step in lower case."""
    return _texts(spark, data_dir).select(*ROW, tx.normalize("text").alias("result"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lower-cased text split into tokens on white space."""
    return _texts(spark, data_dir).select(*ROW, tx.tokenize(tx.normalize("text")).alias("tokens"))


def _lemmas(spark: SparkSession, data_dir: str, tie_break: str = "codepoint") -> DataFrame:
    c = cleaner(spark, data_dir, tie_break)
    toks = _texts(spark, data_dir).select(*ROW, tx.tokenize(tx.normalize("text")).alias("tokens"))
    return c.lemmatizer.apply(toks, "tokens", "lemmas").select(*ROW, "lemmas")


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens replaced by their noun lemma; the shortest known candidate wins, ties by code point."""
    return _lemmas(spark, data_dir)


def wordnet_lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noun lemmas with dictionary tie-breaking: among equally short known candidates the first wins.

    Candidates come in the dictionary's order: the token, then its irregular
    forms or the suffix rewrites in their listed order. The lexicon and the
    irregular forms are the ones given in the data folder.
    """
    return _lemmas(spark, data_dir, tie_break="first")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmas without stop words (both lists), order and repeats kept."""
    return cleaner(spark, data_dir).without_stop_words(_lemmas(spark, data_dir), "lemmas", "tokens").select(*ROW, "tokens")


def min_token_length(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """The previous step keeping tokens of at least ``n`` characters."""
    return remove_stop_words(spark, data_dir).select(*ROW, tx.min_token_length("tokens", n).alias("tokens"))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_tokens(_texts(spark, data_dir), cleaner(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning per stored row: cleaned text and its tokens."""
    return _clean(spark, data_dir).select(*ROW, "cleaned_text", "tokens")


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cleaned tokens per stored row."""
    return _clean(spark, data_dir).select(*ROW, tx.token_count("tokens").alias("n_tokens"))


def stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tokens reduced to their Porter stems."""
    return _clean(spark, data_dir).select(*ROW, stem_tokens("tokens").alias("stems"))


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an estimate (1% error) of distinct cleaned terms per outlet."""
    return agg.approx_distinct_terms(_clean(spark, data_dir))


def written_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written calendar date of each stored row."""
    return headlines(spark, data_dir).select(*ROW, "publishedat", parse_date("publishedat").alias("published_date"))


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day of each stored row's written date."""
    df = headlines(spark, data_dir).select(*ROW, parse_date("publishedat").alias("published_date"))
    p = parts("published_date")
    return df.select("*", p["year"].alias("year"), p["month"].alias("month"), p["day"].alias("day"))


def month_filter(spark: SparkSession, data_dir: str, months: Sequence[int] = (11,),
                 year: int | None = None) -> DataFrame:
    """Stored rows published in the chosen months, with their date."""
    return months_of(headlines(spark, data_dir), months, year)


def source_filter(spark: SparkSession, data_dir: str, sources: Sequence[str] = tuple(SCIENCE_SOURCES)) -> DataFrame:
    """Stored rows of the chosen outlets."""
    return by_source(headlines(spark, data_dir), list(sources)).select(*ARTICLE_COLUMNS)


def sql_source_query(spark: SparkSession, data_dir: str,
                     sources: Sequence[str] = tuple(SCIENCE_SOURCES)) -> DataFrame:
    """The same selection in SQL over the article table registered as a view."""
    return by_sql(headlines(spark, data_dir), list(sources)).select(*ARTICLE_COLUMNS)


def category_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored row once per category its outlet belongs to."""
    return assign(headlines(spark, data_dir), table(spark, data_dir, "outlet_categories"))


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` stored rows in a fixed order, numbered from 0."""
    order = [F.col(c).asc_nulls_first() for c in
             ("fetched_at", "batch_id", "source", "url", "title", "description", "author", "publishedat",
              "urltoimage")]
    return first_rows(headlines(spark, data_dir), order, n)


def daily_headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct articles and distinct runs per outlet and written day."""
    df = headlines(spark, data_dir).withColumn("published_date", parse_date("publishedat"))
    return agg.daily_counts(df).select("source", "published_date", "n_rows", "n_articles", "n_batches")


def source_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outlet named in the catalogue, the category lists or the stored articles."""
    return agg.source_set({
        "in_outlets": table(spark, data_dir, "outlets"),
        "in_categories": table(spark, data_dir, "outlet_categories"),
        "in_headlines": headlines(spark, data_dir),
    }).select("source", "in_outlets", "in_categories", "in_headlines")


def document_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable id for every distinct (source, url) article key."""
    keys = headlines(spark, data_dir).where(F.col("source").isNotNull() & F.col("url").isNotNull()) \
        .select("source", "url").distinct()
    return keys.select("source", "url", doc_id_of().alias("doc_id"))


# DuckDB statements stating what the jobs above return, over the tables as views of the same names.

#: The written calendar date at the start of ``publishedat``.
WRITTEN_DATE_SQL = r"TRY_CAST(NULLIF(regexp_extract(publishedat, '^(\d{4}-\d{1,2}-\d{1,2})(\D|$)', 1), '') AS DATE)"

DOCUMENT_TEXT_SQL = "SELECT source, url, batch_id, publishedat, title || ' ' || description AS text FROM headlines"

STRIP_NON_WORD_SQL = r"""
SELECT source, url, batch_id,
  regexp_replace(coalesce(title || ' ' || description, ''), '[^\p{L}\p{N}_]+', ' ', 'g') AS result
FROM headlines
"""

STRIP_DIGITS_SQL = r"""
SELECT source, url, batch_id,
  regexp_replace(regexp_replace(coalesce(title || ' ' || description, ''), '[^\p{L}\p{N}_]+', ' ', 'g'),
                 '[0-9]+', '', 'g') AS result
FROM headlines
"""

PARSE_DATE_SQL = f"SELECT source, url, batch_id, publishedat, {WRITTEN_DATE_SQL} AS published_date FROM headlines"

DATE_PARTS_SQL = f"""
SELECT source, url, batch_id, d AS published_date, CAST(year(d) AS INTEGER) AS year,
  CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM (SELECT *, {WRITTEN_DATE_SQL} AS d FROM headlines)
"""

MONTH_FILTER_SQL = f"""
SELECT * FROM (SELECT *, {WRITTEN_DATE_SQL} AS published_date FROM headlines)
WHERE published_date IS NOT NULL AND month(published_date) = 11
"""

#: Rows of the two science outlets; the SQL selection states the same.
SOURCE_FILTER_SQL = "SELECT * FROM headlines WHERE source IN ('star-chart-news', 'lab-notes-weekly')"

CATEGORY_ASSIGN_SQL = """
SELECT c.category, h.* FROM headlines h
JOIN (SELECT DISTINCT category, source FROM outlet_categories) c ON h.source = c.source
"""

PREVIEW_SQL = """
SELECT CAST(row_number() OVER o - 1 AS INTEGER) AS position, source, author, title, description, url, urltoimage,
  publishedat, batch_id, fetched_at
FROM headlines
WINDOW o AS (ORDER BY fetched_at NULLS FIRST, batch_id NULLS FIRST, source NULLS FIRST, url NULLS FIRST,
             title NULLS FIRST, description NULLS FIRST, author NULLS FIRST, publishedat NULLS FIRST,
             urltoimage NULLS FIRST)
QUALIFY position < 20
"""

DAILY_HEADLINE_COUNTS_SQL = f"""
SELECT source, {WRITTEN_DATE_SQL} AS published_date, count(*) AS n_rows, count(DISTINCT url) AS n_articles,
  count(DISTINCT batch_id) AS n_batches
FROM headlines GROUP BY ALL
"""

SOURCE_SET_SQL = """
WITH u AS (SELECT source, true AS o, false AS c, false AS h FROM outlets
           UNION ALL SELECT source, false, true, false FROM outlet_categories
           UNION ALL SELECT source, false, false, true FROM headlines)
SELECT source, bool_or(o) AS in_outlets, bool_or(c) AS in_categories, bool_or(h) AS in_headlines
FROM u WHERE source IS NOT NULL GROUP BY source
"""
