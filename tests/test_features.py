"""Corpus features compared with a plain-Python count over the latest version of every article."""

import math
from collections import Counter

import pytest

from tests.support import duck_rows
from tests.test_text import _reference_lists, py_clean
from topicwire.operators.features import corpus_vocabulary, term_counts
from topicwire.plans import models
from topicwire.plans.common import cleaner
from topicwire.sources.store import LATEST_ORDER

LATEST = f"""
SELECT source, url, title, description, publishedat FROM headlines WHERE url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, url ORDER BY {", ".join(
    c + " DESC NULLS LAST" for c in LATEST_ORDER)}) = 1
"""


@pytest.fixture(scope="module")
def py_corpus(spark, sf001):
    lemmas, exc, stops = _reference_lists(cleaner(spark, sf001))
    _, rows = duck_rows(sf001, LATEST)
    return {(s, u): py_clean(t, d, lemmas, exc, stops) for s, u, t, d, _ in rows}


def _vocab(docs):
    tf, df = Counter(), Counter()
    for toks in docs.values():
        tf.update(toks)
        df.update(set(toks))
    ranked = sorted(tf, key=lambda t: (-tf[t], t.encode("utf-8")))
    return [(i, t, tf[t], df[t]) for i, t in enumerate(ranked)], df


def test_vocabulary(spark, sf001, py_corpus):
    expected, _ = _vocab(py_corpus)
    got = sorted(tuple(r) for r in models.vocabulary(spark, sf001).collect())
    assert got == expected
    min2 = [t for t in expected if t[3] >= 2]
    got2 = sorted(tuple(r) for r in models.vocabulary_min_df(spark, sf001).collect())
    assert got2 == [(i, t, tf, df) for i, (_, t, tf, df) in enumerate(min2)]


def test_counts_idf_tfidf(spark, sf001, py_corpus):
    vocab, df = _vocab(py_corpus)
    ids = {t: i for i, t, _, _ in vocab}
    n = len(py_corpus)
    idf = {t: math.log((n + 1) / (df[t] + 1)) for t in ids}
    counts = {(s, u, ids[t]): c for (s, u), toks in py_corpus.items() for t, c in Counter(toks).items()}
    got = {(r.source, r.url, r.term_id): r["count"] for r in models.term_counts(spark, sf001).collect()}
    assert got == counts
    got_idf = {r.term: r.idf for r in models.idf(spark, sf001).collect()}
    assert got_idf.keys() == idf.keys() and all(math.isclose(got_idf[t], idf[t], rel_tol=1e-12) for t in idf)
    vocab_terms = {i: t for i, t, _, _ in vocab}
    for r in models.tfidf(spark, sf001).collect():
        assert math.isclose(r.value, counts[(r.source, r.url, r.term_id)] * idf[vocab_terms[r.term_id]],
                            rel_tol=1e-12, abs_tol=1e-15)


def test_category_vocabulary(spark, sf001, py_corpus):
    _, pairs = duck_rows(sf001, "SELECT DISTINCT category, source FROM outlet_categories "
                                "WHERE category IS NOT NULL AND source IS NOT NULL")
    got = {}
    for r in models.category_vocabulary(spark, sf001).collect():
        got.setdefault(r.category, []).append((r.term_id, r.term, r.tf, r.df))
    for cat in {c for c, _ in pairs}:
        members = {s for c, s in pairs if c == cat}
        expected, _ = _vocab({k: v for k, v in py_corpus.items() if k[0] in members})
        assert sorted(got.get(cat, [])) == expected


def test_clean_corpus(spark, sf001, py_corpus):
    from topicwire.plans import storage
    got = {(r.source, r.url): (r.tokens, r.cleaned_text, r.n_tokens, r.published_date)
           for r in storage.clean_corpus(spark, sf001).collect()}
    assert got.keys() == py_corpus.keys()
    _, dates = duck_rows(sf001, f"SELECT source, url, TRY_CAST(NULLIF(regexp_extract(publishedat, "
                                f"'^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})(\\D|$)', 1), '') AS DATE) FROM ({LATEST})")
    for s, u, d in dates:
        tokens, text, n, day = got[(s, u)]
        assert tokens == py_corpus[(s, u)] and text == " ".join(tokens) and n == len(tokens) and day == d


def test_corpus_vocabulary_counts_terms_without_a_count_per_document(spark):
    rows = [("p", ["a", "b", "a"]), ("p", ["b"]), ("p", []), ("q", ["a", "c"]), ("q", None)]
    docs = spark.createDataFrame(rows, "kind string, tokens array<string>")
    found = [tuple(r) for r in corpus_vocabulary(docs, size=2, by=["kind"]).orderBy("kind", "term_id").collect()]
    assert found == [("p", 0, "a", 2, 1), ("p", 1, "b", 2, 2), ("q", 0, "a", 1, 1), ("q", 1, "c", 1, 1)]
    assert [r.term for r in corpus_vocabulary(docs, min_df=2).orderBy("term_id").collect()] == ["a", "b"]


def test_counts_of_whole_documents_stay_where_the_documents_are(spark):
    rows = [("p", "1", ["b", "a", "b", "c", "b"]), ("p", "2", ["a"]), ("p", "3", []), ("p", "4", None), (None, "5", ["a", None, "", None]), ("q", "1", ["a", "a"])]
    docs = spark.createDataFrame(rows, "source string, url string, tokens array<string>")
    counts = term_counts(docs, ["source", "url"], one_row_per_key=True)
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    expected = Counter((s, u, t) for s, u, tokens in rows for t in tokens or [])
    found = [tuple(r) for r in counts.collect()]
    assert len(found) == len(expected) and {r[:3]: r[3] for r in found} == expected
    assert sorted(map(str, found)) == sorted(str(tuple(r)) for r in term_counts(docs, ["source", "url"]).collect())


def test_counts_add_up_rows_of_one_document(spark):
    docs = spark.createDataFrame([("p", ["a", "b"]), ("p", ["a"]), (None, ["a"]), (None, ["a"])], "url string, tokens array<string>")
    assert {tuple(r) for r in term_counts(docs, ["url"]).collect()} == {("p", "a", 2), ("p", "b", 1), (None, "a", 2)}
