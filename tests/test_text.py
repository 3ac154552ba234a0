"""Text cleaning compared with a plain-Python statement of each step, on every stored row."""

import re

import pytest
import regex
from pyspark.sql import functions as F

from topicwire.functions import text as tx
from topicwire.operators.clean import Cleaner, clean_tokens
from topicwire.operators.lexicon import NOUN_SUFFIX_RULES, Lemmatizer
from topicwire.plans import articles
from topicwire.plans.common import cleaner


def py_normalize(text):
    s = regex.sub(r"[^\p{L}\p{N}_]+", " ", text or "")
    return re.sub("[0-9]+", "", s).lower()


def py_tokens(s):
    return re.findall(r"[^ \t\n\r\f\v]+", s)


def py_lemma(t, lemmas, exceptions, tie="codepoint"):
    if t in exceptions:
        cands = [t, *exceptions[t]]
    else:
        cands = [t] + [t[: len(t) - len(old)] + new for old, new in NOUN_SUFFIX_RULES if t.endswith(old)]
    found = [c for c in cands if c in lemmas]
    if not found:
        return t
    if tie == "codepoint":
        return min(found, key=lambda c: (len(c), c))
    return min(found, key=len)


def py_clean(title, description, lemmas, exceptions, stops, n=4):
    text = None if title is None or description is None else f"{title} {description}"
    toks = [py_lemma(t, lemmas, exceptions) for t in py_tokens(py_normalize(text))]
    return [t for t in toks if t not in stops and len(t) >= n]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _reference_lists(c: Cleaner):
    return set(c.lemmatizer.lemmas), {f: list(ls) for f, ls in c.lemmatizer.exceptions}, set(c.stop_words)


def test_clean_text_matches_python(spark, folder):
    c = cleaner(spark, folder)
    lemmas, exc, stops = _reference_lists(c)
    rows = articles._texts(spark, folder).select("title", "description").collect()
    got = clean_tokens(articles._texts(spark, folder), c).select("title", "description", "tokens",
                                                                  "cleaned_text").collect()
    expected = sorted((r.title or "", r.description or "", tuple(py_clean(r.title, r.description, lemmas, exc, stops)))
                      for r in rows)
    actual = sorted((r.title or "", r.description or "", tuple(r.tokens)) for r in got)
    assert actual == expected
    assert all(r.cleaned_text == " ".join(r.tokens) for r in got)


def test_lowercase_and_tokens_match_python(spark, folder):
    df = articles._texts(spark, folder).select("text", tx.normalize("text").alias("norm"),
                                               tx.tokenize(tx.normalize("text")).alias("tokens"))
    for r in df.collect():
        assert r.norm == py_normalize(r.text)
        assert r.tokens == py_tokens(r.norm)


def test_wordnet_tie_break_matches_python(spark, folder):
    c = cleaner(spark, folder, tie_break="first")
    lemmas, exc, _ = _reference_lists(c)
    rows = articles.tokenize(spark, folder).select("tokens").collect()
    got = articles.wordnet_lemmatize(spark, folder).select("lemmas").collect()
    exp = sorted(tuple(py_lemma(t, lemmas, exc, "first") for t in r.tokens) for r in rows)
    assert sorted(tuple(r.lemmas) for r in got) == exp


def test_cleaning_examples(spark):
    lex = spark.createDataFrame([("car",), ("battery",), ("phone",), ("axe",), ("axis",)], "lemma string")
    exc = spark.createDataFrame([("axes", "axe"), ("axes", "axis")], "form string, lemma string")
    stops = spark.createDataFrame([("inline", "about")], "list_name string, word string")
    c = Cleaner.from_tables(lex, exc, stops)
    df = spark.createDataFrame([
        ("cars", "batteries"), ("Café snake_case", "mp3player 2017"), ("A title", None),
        ("phone about", "phone"), ("", ""), ("axes", "x"),
    ], "title string, description string")
    out = clean_tokens(df.withColumn("text", tx.document_text()), c).select("title", "tokens", "cleaned_text")
    got = {r.title: (r.tokens, r.cleaned_text) for r in out.collect()}
    assert got["cars"] == (["battery"], "battery")
    assert got["Café snake_case"] == (["café", "snake_case", "mpplayer"], "café snake_case mpplayer")
    assert got["A title"] == ([], "")
    assert got["phone about"] == (["phone", "phone"], "phone phone")
    assert got[""] == ([], "")
    assert got["axes"] == ([], "")


def test_tokenize_empty_text_gives_empty_list(spark):
    df = spark.createDataFrame([("",), ("   ",), ("a  b\tc",)], "t string")
    assert [r.x for r in df.select(tx.tokenize("t").alias("x")).collect()] == [[], [], ["a", "b", "c"]]


def test_strip_non_word_is_idempotent(spark, sf001):
    df = articles.strip_non_word(spark, sf001).select("result", tx.strip_non_word("result").alias("again"))
    assert df.where(F.col("result") != F.col("again")).count() == 0


def test_lemmatizer_without_exceptions(spark):
    lem = Lemmatizer(("bus", "box", "woman", "city"), ())
    df = spark.createDataFrame([(["buses", "boxes", "women", "cities", "xyz"],)], "tokens array<string>")
    assert df.select(lem.column("tokens").alias("l")).first().l == ["bus", "box", "woman", "city", "xyz"]


def test_distinct_term_estimate_within_five_percent(spark, folder):
    df = articles._clean(spark, folder)
    exact = {r.source: (r.n, r.d) for r in df.select("source", F.explode_outer("tokens").alias("t"))
             .groupBy("source").agg(F.count_distinct("t").alias("d"), F.lit(0).alias("n")).collect()}
    rows = {r.source: r.n for r in df.groupBy("source").count().withColumnRenamed("count", "n").collect()}
    for r in articles.approx_distinct_terms(spark, folder).collect():
        assert r.n_rows == rows[r.source]
        d = exact[r.source][1]
        assert abs(r.distinct_terms - d) <= 0.05 * d


def test_document_text_partial_option(spark):
    df = spark.createDataFrame([("T", None), ("T", "D"), (None, None)], "title string, description string")
    got = df.select(tx.document_text().alias("a"), tx.document_text(keep_partial=True).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(None, "T"), ("T D", "T D"), (None, "")]


@pytest.mark.parametrize("tie", ["codepoint", "first"])
def test_join_lemmatizer_matches_in_plan(spark, folder, tie):
    from topicwire.operators.lexicon import JoinLemmatizer, lemmatizer_from_tables
    from topicwire.plans.common import table
    lex, exc = table(spark, folder, "lexicon"), table(spark, folder, "lemma_exceptions")
    joined = lemmatizer_from_tables(lex, exc, tie, limit=100)
    assert isinstance(joined, JoinLemmatizer)
    toks = articles.tokenize(spark, folder)
    a = sorted((r.url or "", r.batch_id, tuple(r.tokens), tuple(r.lemmas))
               for r in joined.apply(toks, "tokens", "lemmas").collect())
    b = sorted((r.url or "", r.batch_id, tuple(r.tokens), tuple(r.lemmas))
               for r in cleaner(spark, folder, tie).lemmatizer.apply(toks, "tokens", "lemmas").collect())
    assert a == b
