"""The model jobs over stored tables: keys, weight sums, and the export files they leave."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from topicwire.plans import models
from topicwire.plans.common import category_sources, corpus
from topicwire.sources.exports import read_doc_topics, read_topic_terms


def check_weights(df, key, documents):
    """Ten topics for each of ``documents`` keys; weights sum to 1, or are all 0."""
    rows = df.groupBy(*key).agg(F.sum("weight").alias("s"), F.min("weight").alias("least"), F.collect_set("topic").alias("topics")).collect()
    assert len(rows) == documents > 0
    assert all(sorted(r.topics) == list(range(10)) and r.least >= 0 and (r.s == 0 or abs(r.s - 1) < 1e-9) for r in rows)


@pytest.mark.parametrize("job, category", [(models.topic_model_export, "science"), (models.technology_topic_export, "technology")])
def test_exports_of_a_category_model(spark, sf001, tmp_path, monkeypatch, job, category):
    monkeypatch.setattr(models, "work_path", lambda spark, name: f"{tmp_path}/{name}")
    sources = category_sources(spark, sf001, category)
    documents = corpus(spark, sf001).where(F.col("source").isin(sources)).count()
    check_weights(job(spark, sf001), ["doc_id", "source"], documents)
    out = f"{tmp_path}/model-{category}"
    assert read_doc_topics(spark, f"{out}/doc_topics", ()).count() == documents
    assert sorted(r.topic_id for r in read_topic_terms(spark, f"{out}/topic_terms", ()).collect()) == list(range(10))
    assert len([f for f in os.listdir(f"{out}/doc_topics") if f.endswith(".csv")]) > 1
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        job(spark, sf001)


def test_topics_are_distributions_over_the_vocabulary(spark, sf001):
    fitted = models.lda_fit(spark, sf001)
    rows = fitted.groupBy("topic").agg(F.sum("weight").alias("s"), F.countDistinct("term_id").alias("terms")).collect()
    size = models.vocabulary(spark, sf001).count()
    assert sorted(r.topic for r in rows) == list(range(10))
    assert all(abs(r.s - 1) < 1e-9 and r.terms == size for r in rows)


@pytest.mark.parametrize("job", [models.lda_infer, models.lda_online_fit])
def test_every_document_is_scored(spark, sf001, job):
    check_weights(job(spark, sf001), ["source", "url"], corpus(spark, sf001).count())


def test_each_category_reads_only_its_own_documents(spark, sf001):
    plans = models._per_category(spark, sf001, lambda name, docs: (name, docs._jdf.queryExecution().executedPlan().toString()))
    assert len(plans) == 5
    for _, plan in plans:
        filters = plan.split("PartitionFilters: [")[1].split("]")[0]
        assert "_folder" in filters


def test_only_articles_of_the_categories_are_cleaned(spark, sf001, monkeypatch):
    cleaned = []

    def watched(spark, data_dir, articles=None):
        cleaned.append(articles if articles is not None else models.headlines(spark, data_dir))
        return corpus(spark, data_dir, articles)

    monkeypatch.setattr(models, "corpus", watched)
    models._per_category(spark, sf001, lambda name, docs: docs)
    listed = {r.source for r in models.categories(spark, sf001).collect()}
    read = {r.source for r in cleaned[0].select("source").distinct().collect()}
    assert read and read <= listed and models.headlines(spark, sf001).where(~F.col("source").isin(list(listed))).count() > 0
