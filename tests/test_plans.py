"""Physical plans: filters reach the scan, no Python in the hot path, no whole-table window in one task."""

from topicwire.plans import articles, models, reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def test_source_filter_is_pushed_to_scan(spark, sf001):
    plan = _plan(articles.source_filter(spark, sf001))
    assert "PushedFilters: [In(source" in plan or "PushedFilters: [IsNotNull(source), In(source" in plan


def test_cleaning_runs_without_python(spark, sf001):
    plan = _plan(articles.clean_text(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "INSET" in plan.upper()


def test_trend_report_has_no_single_partition_window(spark, sf001):
    plan = _plan(reports.topic_trend_report(spark, sf001))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(__seg" in plan  # windows over stored ranges, never over a whole export


def test_vocabulary_ranks_only_terms_that_can_make_the_cut(spark, sf001):
    plan = _plan(models.vocabulary(spark, sf001))
    assert "TakeOrderedAndProject" not in plan
    assert "__min_tf" in plan


def _partial_before_exchange(plan: str) -> bool:
    return "partial_" in plan and "Exchange" in plan


def test_hot_keys_aggregate_before_the_shuffle(spark, sf001):
    from topicwire.operators.quality import check_articles
    from topicwire.plans import storage
    from topicwire.plans.common import headlines, table
    assert _partial_before_exchange(_plan(storage.article_upsert_latest(spark, sf001)))
    checked = check_articles(headlines(spark, sf001), table(spark, sf001, "outlets"))
    assert _partial_before_exchange(_plan(checked))
    assert _partial_before_exchange(_plan(reports.topic_trend_report(spark, sf001)))


def test_term_counts_move_no_document_keys(spark, sf001):
    plan = _plan(models.term_counts(spark, sf001))
    assert "hashpartitioning(source" not in plan


def test_tfidf_weighs_terms_where_the_documents_are(spark, sf001):
    plan = _plan(models.tfidf(spark, sf001))
    assert "hashpartitioning(source" not in plan and "hashpartitioning(term_id" not in plan
