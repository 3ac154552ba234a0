"""Topic model properties: planted topics are found, weights are distributions, seeds repeat."""

import pytest
from pyspark.sql import functions as F

from topicwire.functions.weights import dominant_topic
from topicwire.operators.features import idf, term_counts, vocabulary
from topicwire.operators.topics import fit_topics, infer_topics, load_model, save_model, top_terms, topic_term_weights
from topicwire.plans import models

# Made-up word lists of three planted topics.
LISTS = [
    ["goal", "match", "league", "coach", "striker", "season"],
    ["phone", "laptop", "software", "chip", "battery", "screen"],
    ["senate", "ballot", "policy", "voter", "campaign", "governor"],
]


def planted(spark):
    rows = []
    for i in range(90):
        words = LISTS[i % 3]
        rows.append((f"s{i % 3}", f"u{i}", [words[(i // 3 + j * j) % 6] for j in range(30)]))
    rows.append(("s0", "empty", []))
    return spark.createDataFrame(rows, "source string, url string, tokens array<string>")


@pytest.fixture(scope="module")
def fitted(spark):
    docs = planted(spark)
    tm = fit_topics(docs, ["source", "url"], k=3, seed=42, partitions=1)
    return docs, tm, infer_topics(tm, docs).collect()


def test_planted_topics_are_recovered(fitted, spark):
    docs, tm, rows = fitted
    groups = {}
    for r in rows:
        if r.url == "empty":
            continue
        top = max(range(3), key=lambda t: r.weights[t])
        groups.setdefault(int(r.url[1:]) % 3, set()).add(top)
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 3


def test_weights_are_distributions(fitted):
    _, _, rows = fitted
    for r in rows:
        assert all(w >= 0 for w in r.weights)
        total = sum(r.weights)
        assert abs(total - (0.0 if r.url == "empty" else 1.0)) < 1e-9


def test_topic_terms_are_distributions(fitted):
    _, tm, _ = fitted
    sums = {r.topic: r.s for r in topic_term_weights(tm).groupBy("topic").agg(F.sum("weight").alias("s")).collect()}
    assert sorted(sums) == [0, 1, 2] and all(abs(s - 1) < 1e-9 for s in sums.values())
    for r in top_terms(tm, 6).collect():
        scores = [p.score for p in r.pairs]
        assert scores == sorted(scores, reverse=True) and len(scores) == 6


def test_same_seed_repeats(spark, fitted):
    docs, _, rows = fitted
    tm = fit_topics(docs, ["source", "url"], k=3, seed=42, partitions=1)
    again = {r.url: r.weights for r in infer_topics(tm, docs).collect()}
    for r in rows:
        # Messages merge in shuffle-fetch order inside the distributed EM fit, so a refit
        # repeats to floating-point accuracy amplified over the iterations, not bit for bit.
        assert again[r.url] == pytest.approx(r.weights, abs=1e-5)


def test_vocabulary_ties_and_idf(spark):
    docs = spark.createDataFrame([("a", ["x", "y", "z"]), ("b", ["x", "y"]), ("c", [])], "url string, tokens array<string>")
    counts = term_counts(docs, ["url"])
    vocab = vocabulary(counts, size=2)
    assert [(r.term_id, r.term, r.tf, r.df) for r in vocab.orderBy("term_id").collect()] == [
        (0, "x", 2, 2), (1, "y", 2, 2)]
    weights = {r.term: r.idf for r in idf(vocabulary(counts), 3).collect()}
    assert weights["x"] == pytest.approx(0.28768207245178085) and weights["z"] == pytest.approx(0.6931471805599453)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_category_models_sum_to_one(spark, request, folder):
    df = models.category_topic_models(spark, request.getfixturevalue(folder))
    sums = df.groupBy("category", "doc_id").agg(F.sum("weight").alias("s"), F.min("weight").alias("m"),
                                                F.count(F.lit(1)).alias("n")).collect()
    assert sums and all(r.n == 10 and r.m >= 0 and (abs(r.s - 1) < 1e-9 or r.s == 0) for r in sums)


def test_dominant_topic_of_fitted_documents(spark, fitted):
    docs, tm, _ = fitted
    d = infer_topics(tm, docs).select("url", dominant_topic("weights").alias("d"))
    assert d.where(F.col("url") == "empty").first().d is None


def test_category_topic_terms_are_ranked(spark, sf001):
    rows = models.category_topic_terms(spark, sf001).collect()
    lists = {}
    for r in rows:
        lists.setdefault((r.category, r.topic_id), []).append(r)
    assert lists and all(len(v) == 10 for v in lists.values())
    for v in lists.values():
        v.sort(key=lambda r: r.rank)
        assert [r.rank for r in v] == list(range(10))
        scores = [r.score for r in v]
        assert scores == sorted(scores, reverse=True) and 0 < sum(scores) <= 1 + 1e-9


def test_document_ids_are_unique_and_layout_free(spark, sf001):
    from topicwire.plans import articles
    ids = articles.document_id(spark, sf001)
    assert ids.select("doc_id").distinct().count() == ids.count()
    again = {(r.source, r.url): r.doc_id for r in articles.document_id(spark, sf001).repartition(3).collect()}
    assert all(again[(r.source, r.url)] == r.doc_id for r in ids.collect())


def test_headline_trend_sums_to_documents(spark, sf001):
    from topicwire.plans.common import corpus, categories
    trend = models.headline_topic_trend(spark, sf001)
    sums = trend.groupBy("category", "published_date", "source").agg(F.sum("weight").alias("s"),
                                                                       F.count(F.lit(1)).alias("n"))
    docs = corpus(spark, sf001).join(categories(spark, sf001), "source") \
        .where(F.month("published_date") == 11)
    kept = docs.groupBy("category", "published_date", "source").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if(F.col("n_tokens") > 0).alias("with_terms"))
    rows = sums.join(kept, ["category", "published_date", "source"], "full").collect()
    assert rows
    for r in rows:
        assert r.n == 10 and r.docs is not None
        # Every kept document has a vocabulary term here, since each category's vocabulary holds all its terms.
        assert abs(r.s - r.with_terms) <= 1e-9 * max(1, r.with_terms)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 50])
def test_vocabulary_cut_keeps_exact_ranks(spark, size):
    rows = [("a", ["x", "x", "y", "z", "w"]), ("b", ["y", "z", "v", "u"]), ("c", ["x", "t"]), ("d", [])]
    docs = spark.createDataFrame(rows, "url string, tokens array<string>")
    got = [(r.term_id, r.term) for r in vocabulary(term_counts(docs, ["url"]), size=size).orderBy("term_id").collect()]
    tf = {}
    for _, toks in rows:
        for t in toks:
            tf[t] = tf.get(t, 0) + 1
    expected = sorted(tf, key=lambda t: (-tf[t], t))[:size]
    assert got == list(enumerate(expected))


def test_words_of_every_document_count_too(spark, tmp_path):
    rows = [("s", f"u{k}", ["shared", *words]) for k, words in enumerate([[], ["goal"], ["goal", "coach"], ["chip"]])] + [("s", "none", [])]
    for docs in (rows[:4], rows[:1], rows):
        tm = fit_topics(spark.createDataFrame(docs, "source string, url string, tokens array<string>"), ["source", "url"], k=3, partitions=1)
        terms = {w for *_, tokens in docs for w in tokens}
        weights = topic_term_weights(tm).collect()
        assert {(r.topic, r.term) for r in weights} == {(t, w) for t in range(3) for w in terms} and len(weights) == 3 * len(terms)
        assert all(abs(sum(r.weight for r in weights if r.topic == t) - 1) < 1e-9 for t in range(3))
        assert all(len(r.pairs) > 0 for r in top_terms(tm, 2).collect()) and top_terms(tm, 2).count() == 3
        scored = {r.url: r.weights for r in infer_topics(tm).collect()}
        assert all(abs(sum(scored[url]) - bool(tokens)) < 1e-9 for _, url, tokens in docs)
        save_model(tm, f"{tmp_path}/{len(docs)}")
        again = infer_topics(load_model(spark, f"{tmp_path}/{len(docs)}"), tm.corpus).collect()
        assert all(r.weights == pytest.approx(scored[r.url]) for r in again)
