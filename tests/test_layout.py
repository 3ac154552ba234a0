"""Results do not depend on how the data is partitioned."""

import pytest

from tests.support import assert_same_rows
from topicwire.plans import articles, reports


@pytest.mark.parametrize("job", [reports.topic_trend_report, reports.row_index, reports.dimension_members])
def test_same_result_under_other_partition_counts(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[1], results[0])
    assert_same_rows(results[2], results[0])


def test_cleaning_does_not_depend_on_input_partitioning(spark, sf001):
    from topicwire.operators.clean import clean_tokens
    from topicwire.plans.common import cleaner
    base = articles._texts(spark, sf001)
    one = clean_tokens(base.coalesce(1), cleaner(spark, sf001)).select("url", "batch_id", "tokens").collect()
    many = clean_tokens(base.repartition(7), cleaner(spark, sf001)).select("url", "batch_id", "tokens").collect()
    assert_same_rows(many, one)


def test_wide_report_with_dominant_topic(spark, sf001):
    wide = reports.wide_report(spark, sf001, with_dominant=True)
    assert wide.columns[:7] == ["category", "row_index", "doc_id", "probs", "published_date", "source",
                                "dominant_topic"]
    by_doc = {}
    for r in reports.dominant_topic(spark, sf001).collect():
        by_doc.setdefault((r.category, r.doc_id), set()).add(r.dominant_topic)
    for r in wide.select("category", "doc_id", "dominant_topic").collect():
        assert r.dominant_topic in by_doc[(r.category, r.doc_id)]
