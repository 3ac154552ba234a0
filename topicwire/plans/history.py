"""Jobs on the collection itself: what outlets changed after publishing, which stories they share, and when they weren't collected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import history
from ..operators.stories import story_groups
from ..session import stored
from ..sources.store import LATEST_ORDER
from .common import ARTICLE_KEY, corpus, headlines, table


def headline_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each article's title and description, which the keyed store overwrites."""
    return history.text_versions(headlines(spark, data_dir), ARTICLE_KEY, LATEST_ORDER, ["title", "description"])


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which an outlet wasn't collected, so that a dip in a chart can be told from missing data."""
    return history.collection_gaps(table(spark, data_dir, "feed_responses"), table(spark, data_dir, "outlets"))


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article with the story it tells, the article that had it first, and how many articles and outlets carry it.

    So one agency text isn't taken for many outlets' own interest. An article without words is a story of its own.
    """
    seen = headlines(spark, data_dir).groupBy(*ARTICLE_KEY).agg(F.min("fetched_at").alias("first_seen"))
    docs = corpus(spark, data_dir).select(*ARTICLE_KEY, "tokens").join(seen, ARTICLE_KEY)  # both are grouped by that key already
    docs = stored(story_groups(stored(docs, "articles")).select(*ARTICLE_KEY, "first_seen", "story"), "stories")
    by_outlet = docs.groupBy("story", "source").agg(F.min(F.struct("first_seen", *ARTICLE_KEY)).alias("first"), F.count("*").alias("n"))
    stories = by_outlet.groupBy("story").agg(F.min("first").alias("first"), F.sum("n").alias("n_documents"), F.count("*").alias("n_sources"))
    told = docs.join(stories, "story").select(*ARTICLE_KEY, "first_seen", F.col("first.source").alias("story_source"),
                                              F.col("first.url").alias("story_url"), "n_documents", "n_sources")
    alone = docs.where("story is null").select(*ARTICLE_KEY, "first_seen", "source", "url", F.lit(1).cast("long"), F.lit(1).cast("long"))
    return told.union(alone)


HEADLINE_REVISIONS_SQL = """
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY source, url ORDER BY batch_id NULLS FIRST, fetched_at NULLS FIRST, title NULLS FIRST,
        description NULLS FIRST, author NULLS FIRST, publishedat NULLS FIRST, urltoimage NULLS FIRST) AS n
    FROM headlines WHERE url IS NOT NULL
), marked AS (
    SELECT *, n = 1 OR title IS DISTINCT FROM lag(title) OVER w OR description IS DISTINCT FROM lag(description) OVER w AS changed
    FROM ordered WINDOW w AS (PARTITION BY source, url ORDER BY n)
), numbered AS (
    SELECT *, CAST(sum(CAST(changed AS INT)) OVER (PARTITION BY source, url ORDER BY n) AS INT) AS version FROM marked
)
SELECT source, url, version, title, description, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM numbered GROUP BY source, url, version, title, description
"""

COLLECTION_GAPS_SQL = """
WITH fetches AS (SELECT source, CAST(fetched_at AS DATE) AS day, status, code FROM feed_responses),
period AS (SELECT min(day) AS a, max(day) AS b FROM fetches),
days AS (SELECT source, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM outlets, period WHERE collected),
missing AS (
    SELECT source, day, day - CAST(row_number() OVER (PARTITION BY source ORDER BY day) AS INT) AS gap
    FROM days ANTI JOIN (SELECT source, day FROM fetches WHERE status = 'ok') USING (source, day)
), gaps AS (SELECT source, min(day) AS first_day, max(day) AS last_day FROM missing GROUP BY source, gap)
SELECT g.source, first_day, last_day, CAST(last_day - first_day + 1 AS INT) AS n_days, count(f.source) AS n_failed,
    list_sort(list_distinct(list(f.code))) AS codes
FROM gaps g LEFT JOIN fetches f ON f.source = g.source AND f.day BETWEEN first_day AND last_day
GROUP BY g.source, first_day, last_day
"""
