"""Report jobs over the exports of earlier model runs.

The document-topic export holds one row per document with its ten topic
weights printed as a list; the topic-term export holds each topic's ten
heaviest (word, score) pairs, printed. These jobs rebuild the tables behind
the trend charts and word clouds from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.dates import parse_date
from ..functions.weights import dominant_topic as dominant, format_weights, max_weight, parse_weights
from ..operators import aggregates as agg
from ..operators.joins import row_index_full_join as layout_join, selection_filter as select_points
from ..operators.ordering import row_index as add_row_index
from ..operators.reshape import explode_terms as explode_pairs, topic_columns as spread, topic_weights_long
from ..schemas import TOPIC_COLUMNS
from .common import export_order, exports, filled_exports, table

NOVEMBER = (11,)


def topic_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed topic weight per category, day, outlet and topic for November (any year).

    Gaps in timestamp and outlet are filled from the row above within each
    export first; rows without a date are dropped. Sums, not means.
    """
    filled = filled_exports(spark, data_dir).withColumn("published_date", parse_date("publishedat"))
    kept = filled.where(F.month("published_date").isin(list(NOVEMBER)))
    long = topic_weights_long(kept, ["category", "published_date", "source"])
    return agg.topic_trend(long).select("category", "published_date", "source", "topic", "weight")


def topic_trend(spark: SparkSession, data_dir: str, topics: Sequence[int] | None = None) -> DataFrame:
    """Summed weight per category, day, outlet and topic over all months, without filling."""
    df = exports(spark, data_dir).withColumn("published_date", parse_date("publishedat")) \
        .where(F.col("published_date").isNotNull() & F.col("source").isNotNull())
    long = topic_weights_long(df, ["category", "published_date", "source"])
    return agg.topic_trend(long, topics=topics).select("category", "published_date", "source", "topic", "weight")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with each null timestamp or outlet taken from the nearest row above, per category."""
    return filled_exports(spark, data_dir).select("category", "doc_id", "probs", "publishedat", "source")


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense 0-based position of every export row within its category, in id order."""
    return add_row_index(exports(spark, data_dir), export_order(), ["category"]) \
        .select("category", "row_index", "doc_id", "probs", "publishedat", "source")


def weights_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed weights read back as doubles, with their count."""
    w = parse_weights("probs")
    return exports(spark, data_dir).select("category", "doc_id", w.alias("weights"),
                                           F.size(w).cast("int").alias("n_weights")) \
        .withColumn("n_weights", F.when(F.col("weights").isNotNull(), F.col("n_weights")))


def weights_printed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weights printed again in the export's list form."""
    return exports(spark, data_dir).select("category", "doc_id",
                                           format_weights(parse_weights("probs")).alias("printed"))


def dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's dominant topic and its weight (null for missing or all-zero weights)."""
    w = parse_weights("probs")
    return exports(spark, data_dir).select("category", "doc_id", dominant(w).alias("dominant_topic"),
                                           max_weight(w).alias("max_weight"))


def dominant_topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and outlet: documents each topic dominates and their share."""
    df = filled_exports(spark, data_dir).withColumn("weights", parse_weights("probs"))
    return agg.dominant_topic_share(df).select("category", "source", "dominant_topic", "n_docs", "share")


def topic_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with one weight column per topic beside each row."""
    return spread(exports(spark, data_dir))


def doc_topic_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct export row and topic, with its weight."""
    df = exports(spark, data_dir).distinct()
    return topic_weights_long(df, ["category", "doc_id", "publishedat", "source"]) \
        .select("category", "doc_id", "topic", "weight", "publishedat", "source")


def topic_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and peak weight of each topic per category and outlet."""
    long = topic_weights_long(exports(spark, data_dir), ["category", "source"])
    return agg.topic_measures(long).select("category", "source", "topic", "total", "peak")


def document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct documents per category and outlet of the export."""
    return agg.document_counts(exports(spark, data_dir)).select("category", "source", "n_rows", "n_docs")


def dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (month, day, outlet) a trend selection can offer, per category."""
    df = filled_exports(spark, data_dir).withColumn("published_date", parse_date("publishedat"))
    return agg.dimension_members(df)


def top_source(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The outlets giving most summed weight to each topic, per category."""
    long = topic_weights_long(filled_exports(spark, data_dir), ["category", "source"])
    return agg.top_sources(long, n).select("category", "topic", "rank", "source", "weight")


DEFAULT_SELECTION = [(11, 4, "byte-harbor")]


def selection_filter(spark: SparkSession, data_dir: str,
                     selection: Sequence[tuple[int, int, str]] = tuple(DEFAULT_SELECTION)) -> DataFrame:
    """The November trend restricted to the selected (month, day, outlet) points."""
    return select_points(topic_trend_report(spark, data_dir), list(selection))


def explode_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per printed (word, score) pair of the topic-term export, with its rank."""
    return explode_pairs(table(spark, data_dir, "topic_term_exports"))


def word_cloud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed score and pair count per category, topic and word."""
    return agg.word_cloud(explode_terms(spark, data_dir)) \
        .select("category", "topic_id", "word", "score", "n_pairs")


def word_scores(spark: SparkSession, data_dir: str, category: str = "technology",
                topics: Sequence[int] | None = None) -> DataFrame:
    """Summed score per word over chosen topics of one category: the combined word cloud."""
    pairs = explode_terms(spark, data_dir).where(F.col("category") == category)
    return agg.word_scores(pairs, topics).select("word", "score", "n_topics")


def topic_top_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` heaviest words of each topic, ranked from 1; ties by word, then list rank."""
    from pyspark.sql import Window
    pairs = explode_terms(spark, data_dir)
    w = Window.partitionBy("category", "topic_id").orderBy(F.col("score").desc(), F.col("word").asc(),
                                                          F.col("rank").asc())
    return pairs.withColumn("new_rank", F.row_number().over(w)).where(F.col("new_rank") <= n) \
        .select("category", "topic_id", F.col("new_rank").cast("int").alias("rank"), "word", "score")


def wide_report(spark: SparkSession, data_dir: str, category: str | None = None,
                with_dominant: bool = False) -> DataFrame:
    """The wide report: filled gaps, calendar dates, one column per topic and a row index.

    ``with_dominant`` adds ``dominant_topic`` after the outlet: the position
    of the largest weight, for reports that colour documents by topic.
    """
    filled = filled_exports(spark, data_dir, row_index="row_index", category=category)
    wide = spread(filled.withColumn("published_date", parse_date("publishedat")))
    extra = [dominant(parse_weights("probs")).alias("dominant_topic")] if with_dominant else []
    return wide.select("category", "row_index", "doc_id", "probs", "published_date", "source", *extra,
                       *TOPIC_COLUMNS)


def row_index_full_join(spark: SparkSession, data_dir: str, category: str = "technology",
                        topic: int = 9) -> DataFrame:
    """The workbook layout: report rows beside one topic's words by row position, full outer."""
    report = wide_report(spark, data_dir, category).select("row_index", "doc_id", "published_date", "source")
    words = explode_terms(spark, data_dir).where((F.col("category") == category) & (F.col("topic_id") == topic))
    return layout_join(report, words).select("row_index", "doc_id", "published_date", "source", "word", "score")


def topic_share_by_outlet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's share of an outlet's summed weight per category and calendar month.

    Summed weights grow with an outlet's volume; shares make outlets of very
    different size comparable on the trend charts. Gaps are filled as for
    the trend report; rows without a date or outlet are left out. The share
    is null for a month whose weights are all zero.
    """
    from pyspark.sql import Window
    filled = filled_exports(spark, data_dir).withColumn("published_date", parse_date("publishedat")) \
        .where(F.col("published_date").isNotNull() & F.col("source").isNotNull()) \
        .withColumn("year", F.year("published_date")).withColumn("month", F.month("published_date"))
    long = topic_weights_long(filled, ["category", "year", "month", "source"])
    sums = agg.topic_trend(long, by=["category", "year", "month", "source"])
    total = F.sum("weight").over(Window.partitionBy("category", "year", "month", "source"))
    return sums.withColumn("share", F.when(total > 0, F.col("weight") / total)) \
        .select("category", "year", "month", "source", "topic", "weight", "share")


# DuckDB statements stating what the jobs above return, over the tables as views of the same names.

#: The written calendar date at the start of ``publishedat``.
WRITTEN_DATE_SQL = r"TRY_CAST(NULLIF(regexp_extract(publishedat, '^(\d{4}-\d{1,2}-\d{1,2})(\D|$)', 1), '') AS DATE)"

#: The export with gaps filled per category and each row's 0-based position.
FILLED_EXPORTS_SQL = r"""
SELECT category, doc_id, probs,
  last_value(publishedat IGNORE NULLS) OVER w AS publishedat,
  last_value(source IGNORE NULLS) OVER w AS source,
  CAST(row_number() OVER w - 1 AS BIGINT) AS row_index
FROM doc_topic_exports
WINDOW w AS (PARTITION BY category ORDER BY doc_id NULLS FIRST, probs NULLS FIRST,
             publishedat NULLS FIRST, source NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TOPIC_TREND_REPORT_SQL = f"""
WITH filled AS ({FILLED_EXPORTS_SQL}),
dated AS (SELECT category, source, TRY_CAST(probs AS DOUBLE[]) AS w, {WRITTEN_DATE_SQL} AS published_date
          FROM filled WHERE month({WRITTEN_DATE_SQL}) = 11),
long AS (SELECT category, published_date, source, unnest(range(len(w))) AS topic, unnest(w) AS weight FROM dated)
SELECT category, published_date, source, CAST(topic AS INTEGER) AS topic, sum(weight) AS weight
FROM long GROUP BY ALL
"""

TOPIC_TREND_SQL = f"""
WITH dated AS (SELECT category, source, TRY_CAST(probs AS DOUBLE[]) AS w, {WRITTEN_DATE_SQL} AS published_date
               FROM doc_topic_exports),
long AS (SELECT category, published_date, source, unnest(range(len(w))) AS topic, unnest(w) AS weight
         FROM dated WHERE published_date IS NOT NULL AND source IS NOT NULL)
SELECT category, published_date, source, CAST(topic AS INTEGER) AS topic, sum(weight) AS weight
FROM long GROUP BY ALL
"""

FORWARD_FILL_SQL = f"SELECT category, doc_id, probs, publishedat, source FROM ({FILLED_EXPORTS_SQL})"

ROW_INDEX_SQL = r"""
SELECT category,
  CAST(row_number() OVER (PARTITION BY category ORDER BY doc_id NULLS FIRST, probs NULLS FIRST,
                          publishedat NULLS FIRST, source NULLS FIRST) - 1 AS BIGINT) AS row_index,
  doc_id, probs, publishedat, source
FROM doc_topic_exports
"""

PARSE_WEIGHTS_SQL = """
SELECT category, doc_id, TRY_CAST(probs AS DOUBLE[]) AS weights,
  CAST(len(TRY_CAST(probs AS DOUBLE[])) AS INTEGER) AS n_weights
FROM doc_topic_exports
"""

DOMINANT_TOPIC_SQL = """
WITH p AS (SELECT category, doc_id, TRY_CAST(probs AS DOUBLE[]) AS w FROM doc_topic_exports)
SELECT category, doc_id,
  CASE WHEN list_max(w) > 0 THEN CAST(list_position(w, list_max(w)) - 1 AS INTEGER) END AS dominant_topic,
  CASE WHEN list_max(w) > 0 THEN list_max(w) END AS max_weight
FROM p
"""

DOMINANT_TOPIC_SHARE_SQL = f"""
WITH p AS (SELECT category, source, TRY_CAST(probs AS DOUBLE[]) AS w FROM ({FILLED_EXPORTS_SQL})),
d AS (SELECT category, source, CAST(list_position(w, list_max(w)) - 1 AS INTEGER) AS dominant_topic
      FROM p WHERE list_max(w) > 0 AND source IS NOT NULL),
c AS (SELECT category, source, dominant_topic, count(*) AS n_docs FROM d GROUP BY ALL)
SELECT category, source, dominant_topic, n_docs,
  n_docs / sum(n_docs) OVER (PARTITION BY category, source) AS share
FROM c
"""

TOPIC_COLUMNS_SQL = ("WITH p AS (SELECT *, TRY_CAST(probs AS DOUBLE[]) AS w FROM doc_topic_exports) "
                     "SELECT category, doc_id, probs, publishedat, source, "
                     + ", ".join(f"w[{i + 1}] AS topic{i}" for i in range(10)) + " FROM p")

DOC_TOPIC_LONG_SQL = """
WITH d AS (SELECT DISTINCT * FROM doc_topic_exports),
l AS (SELECT category, doc_id, publishedat, source, unnest(range(len(TRY_CAST(probs AS DOUBLE[])))) AS topic,
             unnest(TRY_CAST(probs AS DOUBLE[])) AS weight FROM d)
SELECT category, doc_id, CAST(topic AS INTEGER) AS topic, weight, publishedat, source FROM l
"""

TOPIC_MEASURES_SQL = """
WITH l AS (SELECT category, source, unnest(range(len(TRY_CAST(probs AS DOUBLE[])))) AS topic,
                  unnest(TRY_CAST(probs AS DOUBLE[])) AS weight FROM doc_topic_exports)
SELECT category, source, CAST(topic AS INTEGER) AS topic, sum(weight) AS total, max(weight) AS peak
FROM l GROUP BY ALL
"""

DOCUMENT_COUNTS_SQL = """
SELECT category, source, count(*) AS n_rows, count(DISTINCT doc_id) AS n_docs
FROM doc_topic_exports GROUP BY ALL
"""

DIMENSION_MEMBERS_SQL = f"""
WITH f AS (SELECT category, source, {WRITTEN_DATE_SQL} AS d FROM ({FILLED_EXPORTS_SQL})),
m AS (SELECT DISTINCT category, CAST(month(d) AS INTEGER) AS month FROM f WHERE d IS NOT NULL),
dd AS (SELECT DISTINCT category, CAST(day(d) AS INTEGER) AS day FROM f WHERE d IS NOT NULL),
s AS (SELECT DISTINCT category, source FROM f WHERE source IS NOT NULL)
SELECT category, month, day, source FROM m JOIN dd USING (category) JOIN s USING (category)
"""

TOP_SOURCE_SQL = f"""
WITH l AS (SELECT category, source, unnest(range(len(TRY_CAST(probs AS DOUBLE[])))) AS topic,
                  unnest(TRY_CAST(probs AS DOUBLE[])) AS weight
           FROM ({FILLED_EXPORTS_SQL}) WHERE source IS NOT NULL),
t AS (SELECT category, CAST(topic AS INTEGER) AS topic, source, sum(weight) AS weight FROM l GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category, topic ORDER BY weight DESC, source) AS INTEGER)
             AS rank FROM t)
SELECT category, topic, rank, source, weight FROM r WHERE rank <= 1
"""

SELECTION_FILTER_SQL = f"""
SELECT * FROM ({TOPIC_TREND_REPORT_SQL})
WHERE month(published_date) = 11 AND day(published_date) = 4 AND source = 'byte-harbor'
"""

#: One row per printed (word, score) pair of the topic-term export.
EXPLODE_TERMS_SQL = r"""
WITH x AS (
  SELECT category, topic_id,
    regexp_extract_all(term_weights, '\(\s*(?:''([^'']*)''|"([^"]*)")\s*,\s*([^)]*?)\s*\)', 1) AS w1,
    regexp_extract_all(term_weights, '\(\s*(?:''([^'']*)''|"([^"]*)")\s*,\s*([^)]*?)\s*\)', 2) AS w2,
    regexp_extract_all(term_weights, '\(\s*(?:''([^'']*)''|"([^"]*)")\s*,\s*([^)]*?)\s*\)', 3) AS s
  FROM topic_term_exports),
u AS (SELECT category, topic_id, unnest(range(len(s))) AS rank, unnest(w1) AS a, unnest(w2) AS b,
             unnest(s) AS sc FROM x)
SELECT category, topic_id, CAST(rank AS INTEGER) AS rank, coalesce(a, b) AS word, TRY_CAST(sc AS DOUBLE) AS score
FROM u
"""

WORD_CLOUD_REPORT_SQL = f"""
SELECT category, topic_id, word, sum(score) AS score, count(*) AS n_pairs FROM ({EXPLODE_TERMS_SQL}) GROUP BY ALL
"""

WORD_SCORES_SQL = f"""
SELECT word, sum(score) AS score, count(DISTINCT topic_id) AS n_topics
FROM ({EXPLODE_TERMS_SQL}) WHERE category = 'technology' GROUP BY word
"""

TOPIC_TOP_TERMS_SQL = f"""
WITH r AS (SELECT category, topic_id, word, score,
             CAST(row_number() OVER (PARTITION BY category, topic_id ORDER BY score DESC, word, rank) AS INTEGER)
             AS new_rank FROM ({EXPLODE_TERMS_SQL}))
SELECT category, topic_id, new_rank AS rank, word, score FROM r WHERE new_rank <= 10
"""

#: The wide report: filled gaps, written date, one column per topic, row position per category.
WIDE_REPORT_SQL = (f"WITH f AS ({FILLED_EXPORTS_SQL}), p AS (SELECT *, TRY_CAST(probs AS DOUBLE[]) AS w FROM f) "
                   f"SELECT category, row_index, doc_id, probs, {WRITTEN_DATE_SQL} AS published_date, source, "
                   + ", ".join(f"w[{i + 1}] AS topic{i}" for i in range(10)) + " FROM p")

ROW_INDEX_FULL_JOIN_SQL = f"""
WITH r AS (SELECT row_index, doc_id, published_date, source FROM ({WIDE_REPORT_SQL}) WHERE category = 'technology'),
w AS (SELECT CAST(rank AS BIGINT) AS rank, word, score FROM ({EXPLODE_TERMS_SQL})
      WHERE category = 'technology' AND topic_id = 9)
SELECT coalesce(r.row_index, w.rank) AS row_index, doc_id, published_date, source, word, score
FROM r FULL OUTER JOIN w ON r.row_index = w.rank
"""

TOPIC_SHARE_BY_OUTLET_SQL = f"""
WITH dated AS (SELECT category, source, TRY_CAST(probs AS DOUBLE[]) AS w, {WRITTEN_DATE_SQL} AS d
               FROM ({FILLED_EXPORTS_SQL})),
long AS (SELECT category, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, source,
                unnest(range(len(w))) AS topic, unnest(w) AS weight
         FROM dated WHERE d IS NOT NULL AND source IS NOT NULL),
sums AS (SELECT category, year, month, source, CAST(topic AS INTEGER) AS topic, sum(weight) AS weight
         FROM long GROUP BY ALL)
SELECT *, CASE WHEN sum(weight) OVER g > 0 THEN weight / sum(weight) OVER g END AS share
FROM sums WINDOW g AS (PARTITION BY category, year, month, source)
"""
