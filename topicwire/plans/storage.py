"""Storage jobs: feeds into the article table, keyed stores, the cleaned corpus and CSV exports.

Each job writes below the session's shared checkpoint folder, into a path
of its own, and returns what it wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.weights import parse_weights
from ..operators.quality import check_articles, clean_rows, problem_counts, quarantine_rows
from ..operators.reshape import explode_terms as explode_pairs
from ..schemas import HEADLINES, TOPIC_COLUMNS
from ..session import table_path, work_path
from ..sources import exports as ex
from ..sources.feeds import collect_headlines as collect, flatten_feed, read_landed
from ..sources.store import from_folder, to_folder, ArticleStore, CompactingArticleStore, KeyedArticleStore
from ..sources.tables import article_scan as scan
from .common import corpus, exports, headlines, table
from .reports import wide_report

ARTICLE_COLUMNS = HEADLINES.fieldNames()
log = logging.getLogger(__name__)


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per article of every landed feed response."""
    return flatten_feed(read_landed(spark, table_path(data_dir, "feed_responses")))


def collect_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses flattened and appended to a new article table, read back."""
    return collect(spark, table_path(data_dir, "feed_responses"), work_path(spark, "articles"))


def article_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored article table with its declared schema."""
    return scan(spark, table_path(data_dir, "headlines"))


def article_store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row appended to a new table partitioned by outlet, then read back whole.

    Each row keeps its collection run (``batch_id``). One append may carry
    many runs: appending never touches stored rows, so appending the runs
    together or one by one gives the same table, and one write avoids
    rescanning the input once per run.
    """
    store = ArticleStore(spark, work_path(spark, "article-store"))
    store.append(headlines(spark, data_dir))
    return store.read()


def article_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed store merged with all stored rows: the latest version of each (source, url).

    Rows without a url are rejected; ``KeyedArticleStore.merge`` returns
    their number and the job logs it.
    """
    store = KeyedArticleStore(spark, work_path(spark, "keyed-articles"))
    rejected = store.merge(headlines(spark, data_dir))
    log.info("keyed article store %s: %d rows rejected for a null url", store.store.path, rejected)
    cols = ["source", "url", "author", "title", "description", "urltoimage", "publishedat", "batch_id",
            "fetched_at"]
    return store.latest().select(*cols)


def article_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collection run merged into a keyed store, which is then compacted and read back."""
    store = CompactingArticleStore(spark, work_path(spark, "compacted-articles"))
    store.merge(headlines(spark, data_dir))
    store.compact()
    return store.versions().select("source", "url", "author", "title", "description", "urltoimage", "publishedat", "batch_id", "fetched_at")


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned corpus written as a table partitioned by outlet, read back."""
    path = work_path(spark, "corpus")
    docs = corpus(spark, data_dir).select("source", "url", "batch_id", "publishedat", "published_date",
                                          "cleaned_text", "tokens", "n_tokens")
    docs.withColumn("source", to_folder("source")).hint("rebalance", "source") \
        .write.mode("errorifexists").partitionBy("source").parquet(path)
    back = spark.read.schema(docs.schema).parquet(path)
    return back.select(*docs.columns).withColumn("source", from_folder("source"))


def validate_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems per outlet; problem rows go to a quarantine table, the rest to a checked table."""
    checked = check_articles(headlines(spark, data_dir), table(spark, data_dir, "outlets"))
    root = work_path(spark, "validated")
    checked = checked.checkpoint()
    quarantine_rows(checked).write.mode("errorifexists").parquet(f"{root}/quarantine")
    clean_rows(checked).withColumn("source", to_folder("source")).hint("rebalance", "source") \
        .write.mode("errorifexists").partitionBy("source").parquet(f"{root}/checked")
    return problem_counts(checked).select("source", "problem", "n_rows")


def article_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows written as headerless seven-column CSV and read back."""
    path = work_path(spark, "articles-csv")
    ex.write_article_csv(headlines(spark, data_dir), path)
    return ex.read_article_csv(spark, path)


def doc_topics_csv_write(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """The document-topic export written as headerless CSV per category, read back."""
    path = work_path(spark, "doc-topics")
    ex.write_doc_topics(exports(spark, data_dir).withColumn("weights", parse_weights("probs")), path,
                        single_file=single_file)
    return ex.read_doc_topics(spark, path).select("category", "doc_id", "probs", "publishedat", "source")


def doc_topics_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file of a document-topic CSV folder per category, read into named columns."""
    path = work_path(spark, "doc-topics-raw")
    raw = exports(spark, data_dir)
    raw.write.mode("errorifexists").options(**ex.TEXT_CSV).partitionBy("category") \
        .csv(path)
    return ex.read_doc_topics(spark, path).select("category", "doc_id", "probs", "publishedat", "source")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_pairs(table(spark, data_dir, "topic_term_exports"))


def topic_terms_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's pairs printed again as a headerless export per category, read back as pairs."""
    pairs = _pairs(spark, data_dir)
    lists = pairs.groupBy("category", "topic_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "word", "score"))),
                    lambda p: F.struct(p["word"].alias("word"), p["score"].alias("score"))).alias("pairs"))
    path = work_path(spark, "topic-terms")
    ex.write_topic_terms(lists, path)
    return explode_pairs(ex.read_topic_terms(spark, path)).select("category", "topic_id", "rank", "word", "score")


def topic_terms_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file of a topic-term CSV folder per category: topic id and printed pairs."""
    path = work_path(spark, "topic-terms-raw")
    table(spark, data_dir, "topic_term_exports").write.mode("errorifexists").options(**ex.TEXT_CSV) \
        .partitionBy("category").csv(path)
    return ex.read_topic_terms(spark, path).select("category", "topic_id", "term_weights")


def wide_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide report written as CSV with a header per category and read back by column name."""
    path = work_path(spark, "wide-report")
    ex.write_report(wide_report(spark, data_dir), path)
    back = ex.read_report(spark, path, ex.WIDE_TYPES, {"category": "string"})
    return back.select("category", *ex.WIDE_TYPES)


def wide_report_dominant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide report with each document's dominant topic after the outlet, written as CSV and read back by column name."""
    path = work_path(spark, "wide-report-dominant")
    ex.write_report(wide_report(spark, data_dir, with_dominant=True), path)
    back = ex.read_report(spark, path, ex.WIDE_TYPES | {"dominant_topic": "int"}, {"category": "string"})
    return back.select("category", "row_index", "doc_id", "probs", "published_date", "source", "dominant_topic", *TOPIC_COLUMNS)


def per_topic_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """One word-and-score CSV table per category and topic id, read back."""
    path = work_path(spark, "topic-words")
    ex.write_report(_pairs(spark, data_dir).select("category", "topic_id", "rank", "word", "score"), path,
                    partition_by=("category", "topic_id"))
    back = ex.read_report(spark, path, ex.WORD_TYPES, {"category": "string", "topic_id": "int"})
    return back.select("category", "topic_id", "rank", "word", "score")


def report_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide report and the per-topic word tables written from the two exports; the wide report read back."""
    root = work_path(spark, "report-tables")
    wide = wide_report(spark, data_dir)
    ex.write_report(wide, f"{root}/wide")
    ex.write_report(_pairs(spark, data_dir).select("category", "topic_id", "rank", "word", "score"),
                    f"{root}/topic_words", partition_by=("category", "topic_id"))
    back = ex.read_report(spark, f"{root}/wide", ex.WIDE_TYPES, {"category": "string"})
    return back.select("category", *ex.WIDE_TYPES)


# DuckDB statements stating what the jobs above return, over the tables as views of the same names.

#: One row per article of every landed response.
FEED_FLATTEN_SQL = """
WITH u AS (SELECT response_id, batch_id, fetched_at, source, unnest(articles) AS a,
                  unnest(range(len(articles))) AS position FROM feed_responses)
SELECT response_id, CAST(position AS INTEGER) AS position, batch_id, fetched_at, source, a.author AS author,
  a.title AS title, a.description AS description, a.url AS url, a.urlToImage AS urltoimage,
  a.publishedAt AS publishedat
FROM u
"""

ARTICLE_SCAN_SQL = """
SELECT source, author, title, description, url, urltoimage, publishedat, batch_id, fetched_at FROM headlines
"""

ARTICLE_CSV_SCAN_SQL = "SELECT author, description, publishedat, source, title, url, urltoimage FROM headlines"

#: The latest version of every (source, url); rows without a url are left out.
ARTICLE_UPSERT_LATEST_SQL = """
SELECT source, url, author, title, description, urltoimage, publishedat, batch_id, fetched_at FROM headlines
WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, url ORDER BY batch_id DESC, fetched_at DESC,
  title DESC NULLS LAST, description DESC NULLS LAST, author DESC NULLS LAST, publishedat DESC NULLS LAST,
  urltoimage DESC NULLS LAST) = 1
"""

DOC_TOPICS_CSV_SCAN_SQL = "SELECT category, doc_id, probs, publishedat, source FROM doc_topic_exports"

TOPIC_TERMS_CSV_SCAN_SQL = "SELECT category, topic_id, term_weights FROM topic_term_exports"

VALIDATE_HEADLINES_SQL = r"""
WITH g AS (SELECT source, author, title, description, url, urltoimage, publishedat, batch_id, fetched_at,
                  count(*) AS n FROM headlines GROUP BY ALL),
p AS (SELECT g.*, g.source IN (SELECT source FROM outlets WHERE source IS NOT NULL) AS known FROM g),
x AS (
  SELECT source, 'null_url' AS problem, n FROM p WHERE url IS NULL
  UNION ALL SELECT source, 'null_text', n FROM p WHERE title IS NULL OR description IS NULL
  UNION ALL SELECT source, 'bad_date', n FROM p
    WHERE TRY_CAST(NULLIF(regexp_extract(publishedat, '^(\d{4}-\d{1,2}-\d{1,2})(\D|$)', 1), '') AS DATE) IS NULL
  UNION ALL SELECT source, 'unknown_source', n FROM p WHERE NOT known
  UNION ALL SELECT source, 'exact_repeat', n - 1 FROM p WHERE n > 1)
SELECT source, problem, CAST(sum(n) AS BIGINT) AS n_rows FROM x GROUP BY ALL
"""
