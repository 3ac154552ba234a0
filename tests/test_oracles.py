"""Jobs compared with DuckDB statements of their results, on regular and on odd data."""

import pytest

from tests.support import assert_matches_sql
from topicwire.plans import articles, history, reports, storage, streams

CASES = [
    (reports.topic_trend_report, reports.TOPIC_TREND_REPORT_SQL),
    (reports.topic_trend, reports.TOPIC_TREND_SQL),
    (reports.topic_share_by_outlet, reports.TOPIC_SHARE_BY_OUTLET_SQL),
    (reports.forward_fill, reports.FORWARD_FILL_SQL),
    (reports.row_index, reports.ROW_INDEX_SQL),
    (reports.weights_read, reports.PARSE_WEIGHTS_SQL),
    (reports.dominant_topic, reports.DOMINANT_TOPIC_SQL),
    (reports.dominant_topic_share, reports.DOMINANT_TOPIC_SHARE_SQL),
    (reports.topic_columns, reports.TOPIC_COLUMNS_SQL),
    (reports.doc_topic_long, reports.DOC_TOPIC_LONG_SQL),
    (reports.topic_measures, reports.TOPIC_MEASURES_SQL),
    (reports.document_counts, reports.DOCUMENT_COUNTS_SQL),
    (reports.dimension_members, reports.DIMENSION_MEMBERS_SQL),
    (reports.top_source, reports.TOP_SOURCE_SQL),
    (reports.selection_filter, reports.SELECTION_FILTER_SQL),
    (reports.explode_terms, reports.EXPLODE_TERMS_SQL),
    (reports.word_cloud_report, reports.WORD_CLOUD_REPORT_SQL),
    (reports.word_scores, reports.WORD_SCORES_SQL),
    (reports.topic_top_terms, reports.TOPIC_TOP_TERMS_SQL),
    (reports.wide_report, reports.WIDE_REPORT_SQL),
    (reports.row_index_full_join, reports.ROW_INDEX_FULL_JOIN_SQL),
    (storage.report_tables_export, reports.WIDE_REPORT_SQL),
    (storage.wide_csv_write, reports.WIDE_REPORT_SQL),
    (storage.topic_terms_csv_write, reports.EXPLODE_TERMS_SQL),
    (storage.per_topic_csv_write, reports.EXPLODE_TERMS_SQL),
    (articles.document_text, articles.DOCUMENT_TEXT_SQL),
    (articles.strip_non_word, articles.STRIP_NON_WORD_SQL),
    (articles.strip_digits, articles.STRIP_DIGITS_SQL),
    (articles.written_dates, articles.PARSE_DATE_SQL),
    (articles.date_parts, articles.DATE_PARTS_SQL),
    (articles.month_filter, articles.MONTH_FILTER_SQL),
    (articles.source_filter, articles.SOURCE_FILTER_SQL),
    (articles.sql_source_query, articles.SOURCE_FILTER_SQL),
    (articles.category_assign, articles.CATEGORY_ASSIGN_SQL),
    (articles.preview, articles.PREVIEW_SQL),
    (articles.daily_headline_counts, articles.DAILY_HEADLINE_COUNTS_SQL),
    (articles.source_set, articles.SOURCE_SET_SQL),
    (storage.feed_flatten, storage.FEED_FLATTEN_SQL),
    (storage.collect_headlines, storage.FEED_FLATTEN_SQL),
    (storage.article_scan, storage.ARTICLE_SCAN_SQL),
    (storage.article_store_append, storage.ARTICLE_SCAN_SQL),
    (storage.article_csv_scan, storage.ARTICLE_CSV_SCAN_SQL),
    (storage.article_upsert_latest, storage.ARTICLE_UPSERT_LATEST_SQL),
    (storage.doc_topics_csv_scan, storage.DOC_TOPICS_CSV_SCAN_SQL),
    (storage.topic_terms_csv_scan, storage.TOPIC_TERMS_CSV_SCAN_SQL),
    (storage.validate_headlines, storage.VALIDATE_HEADLINES_SQL),
    (history.headline_revisions, history.HEADLINE_REVISIONS_SQL),
    (history.collection_gaps, history.COLLECTION_GAPS_SQL),
    (streams.ingest_feed_stream, streams.INGEST_FEED_STREAM_SQL),
    (streams.stream_upsert_headlines, streams.STREAM_UPSERT_HEADLINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_regular_data(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_data(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)
