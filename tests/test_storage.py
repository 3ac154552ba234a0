"""Stores, feeds, CSV exports and streams: round trips and edge cases on rows built here."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from topicwire.schemas import FEED_RESPONSE, HEADLINES
from topicwire.sources import exports as ex
from topicwire.sources.feeds import flatten_feed
from topicwire.sources.store import ArticleStore, KeyedArticleStore
from topicwire.streaming.ingest import ingest_feed_stream, read_ingested, read_upserted, stream_upsert

T0 = dt.datetime(2017, 11, 1, 10, 0, 0)
# Made-up text values that stress CSV quoting: commas, quotes, line breaks, blanks, empty and null.
TRICKY = ['a, b', 'say "hi"', "two\nlines", "  padded  ", "", None, "naïve 東京 😀", "x" * 6000, "\\N?"]


def _article(source, url, batch, title="t", fetched=T0):
    return (source, "au", title, "d", url, None, "2017-11-05T10:00:00Z", batch, fetched)


def test_article_csv_round_trip(spark):
    rows = [(t, t, t, "s", t, t, t) for t in TRICKY]
    df = spark.createDataFrame(rows, "author string, description string, publishedat string, source string, "
                                     "title string, url string, urltoimage string")
    path = os.path.join(tempfile.mkdtemp(), "csv")
    ex.write_article_csv(df, path)
    back = ex.read_article_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    with pytest.raises(Exception):
        ex.write_article_csv(df, path)


def test_keyed_store_is_order_independent(spark):
    b1 = [_article("s", "u1", 1, "old"), _article("s", "u2", 1), _article("s", None, 1)]
    b2 = [_article("s", "u1", 2, "new"), _article("s", "u1", 2, "new")]
    schema = HEADLINES
    results = []
    for order in ([b1, b2], [b2, b1], [b1, b2, b1]):
        store = KeyedArticleStore(spark, os.path.join(tempfile.mkdtemp(), "store"))
        rejected = sum(store.merge(spark.createDataFrame(b, schema)) for b in order)
        results.append(sorted(map(tuple, store.latest().collect()), key=str))
        assert rejected == sum(1 for b in order for r in b if r[4] is None)
    assert results[0] == results[1] == results[2]
    assert {r[2] for r in results[0]} == {"new", "t"}


def test_append_store_keeps_repeats(spark):
    rows = [_article("s", "u", 1), _article("s", "u", 1), _article("t", None, 2)]
    store = ArticleStore(spark, os.path.join(tempfile.mkdtemp(), "store"))
    store.append(spark.createDataFrame(rows[:2], HEADLINES))
    first = sorted(map(tuple, store.read().collect()), key=str)
    store.append(spark.createDataFrame(rows[2:], HEADLINES))
    after = sorted(map(tuple, store.read().collect()), key=str)
    assert len(after) == 3 and all(r in after for r in first)


def _responses(spark, rows):
    return spark.createDataFrame(rows, FEED_RESPONSE)


def _response(rid, batch, source, articles, status="ok"):
    return (rid, batch, T0, source, status, None, None, "top", articles)


def _item(url, title="t"):
    return ("au", title, "d", url, None, "2017-11-05")


def test_flatten_skips_empty_and_null_lists(spark):
    df = _responses(spark, [_response(1, 1, "s", [_item("u1"), _item("u2")]), _response(2, 1, "s", []),
                            _response(3, 1, "s", None, "error")])
    rows = flatten_feed(df).select("response_id", "position", "url").collect()
    assert sorted(map(tuple, rows)) == [(1, 0, "u1"), (1, 1, "u2")]


def test_stream_restart_reads_only_new_responses(spark):
    root = tempfile.mkdtemp()
    landing, table, ckpt = (os.path.join(root, p) for p in ("landing", "table", "ckpt"))
    _responses(spark, [_response(1, 1, "s", [_item("u1"), _item("u2")])]).write.parquet(f"{landing}/r1")
    ingest_feed_stream(spark, landing, table, ckpt)
    assert read_ingested(spark, table).count() == 2
    _responses(spark, [_response(2, 2, "s", [_item("u1")])]).write.parquet(f"{landing}/r2")
    ingest_feed_stream(spark, landing, table, ckpt)
    ingest_feed_stream(spark, landing, table, ckpt)
    rows = read_ingested(spark, table).select("response_id", "position").collect()
    assert sorted(map(tuple, rows)) == [(1, 0), (1, 1), (2, 0)]


def test_stream_upsert_keeps_newest_even_when_older_lands_late(spark):
    root = tempfile.mkdtemp()
    landing, store, ckpt = (os.path.join(root, p) for p in ("landing", "store", "ckpt"))
    _responses(spark, [_response(2, 5, "s", [_item("u1", "new")])]).write.parquet(f"{landing}/a")
    stream_upsert(spark, landing, store, ckpt)
    _responses(spark, [_response(1, 3, "s", [_item("u1", "old"), _item("u2")])]).write.parquet(f"{landing}/b")
    stream_upsert(spark, landing, store, ckpt)
    got = {r.url: r.title for r in read_upserted(spark, store).collect()}
    assert got == {"u1": "new", "u2": "t"}


def test_doc_topics_csv_round_trip(spark):
    weights = [[0.25, 0.75], [1e-05, 0.99999], [], None]
    rows = [("c", i, w, p, s) for i, (w, p, s) in enumerate(zip(weights, [None, "", "2017-11-05", "x"],
                                                                     ["s", None, "", "t"]))]
    df = spark.createDataFrame(rows, "category string, doc_id bigint, weights array<double>, publishedat string, "
                                     "source string")
    path = os.path.join(tempfile.mkdtemp(), "dt")
    ex.write_doc_topics(df, path, single_file=True)
    back = ex.read_doc_topics(spark, path)
    assert len(os.listdir(os.path.join(path, "category=c"))) >= 1
    got = {r.doc_id: (r.probs, r.publishedat, r.source) for r in back.collect()}
    parsed = {r.doc_id: r.w for r in back.select("doc_id", F.from_json("probs", "array<double>").alias("w")).collect()}
    for cat, i, w, p, s in rows:
        assert parsed[i] == w and got[i][1:] == (p, s)


def test_doc_topics_export_keeps_every_weight(spark, sf001):
    from topicwire.plans import storage
    from topicwire.plans.common import exports
    back = storage.doc_topics_csv_write(spark, sf001)
    key = ["category", "doc_id", "publishedat", "source"]
    a = sorted((tuple(r[:4]), tuple(r[4] or ())) for r in back.select(*key, F.from_json("probs", "array<double>")).collect())
    b = sorted((tuple(r[:4]), tuple(r[4] or ())) for r in exports(spark, sf001).select(*key, F.from_json("probs", "array<double>")).collect())
    assert a == b


def test_model_export_writes_several_files(spark, sf001):
    from topicwire.plans import models
    from topicwire.plans.common import corpus, headlines, category_sources
    from topicwire.operators.select import source_filter
    docs = corpus(spark, sf001, source_filter(headlines(spark, sf001), category_sources(spark, sf001, "technology")))
    out = os.path.join(tempfile.mkdtemp(), "model")
    models.fit_category(docs, out, single_file=False)
    parts = [f for f in os.listdir(f"{out}/doc_topics") if f.startswith("part-")]
    assert len(parts) > 1
    assert ex.read_doc_topics(spark, f"{out}/doc_topics", partition_by=()).count() == docs.count()


def test_compacted_store_reads_the_same(spark):
    rows = [_article("s", "u1", 1, "a"), _article("s", "u1", 2, "b"), _article("t", "u2", 1)]
    store = KeyedArticleStore(spark, os.path.join(tempfile.mkdtemp(), "store"))
    store.merge(spark.createDataFrame(rows, HEADLINES))
    compacted = store.compact(os.path.join(tempfile.mkdtemp(), "compacted"))
    assert sorted(map(tuple, compacted.latest().collect()), key=str) == \
        sorted(map(tuple, store.latest().collect()), key=str)
    assert compacted.store.read().count() == 2
    compacted.merge(spark.createDataFrame([_article("s", "u1", 3, "c")], HEADLINES))
    assert {r.title for r in compacted.latest().collect()} == {"c", "t"}


def test_streams_over_several_micro_batches(spark):
    root = tempfile.mkdtemp()
    landing = os.path.join(root, "landing")
    # An older run lands last; it must not replace the newer version of u1.
    _responses(spark, [_response(1, 5, "s", [_item("u1", "new")])]).coalesce(1).write.parquet(f"{landing}/a")
    _responses(spark, [_response(2, 6, "s", [_item("u2")])]).coalesce(1).write.parquet(f"{landing}/b")
    _responses(spark, [_response(3, 2, "s", [_item("u1", "old"), _item(None)])]).coalesce(1) \
        .write.parquet(f"{landing}/c")
    ingest_feed_stream(spark, landing, f"{root}/table", f"{root}/c1", max_files_per_trigger=1)
    rows = read_ingested(spark, f"{root}/table").select("response_id", "position").collect()
    assert sorted(map(tuple, rows)) == [(1, 0), (2, 0), (3, 0), (3, 1)]
    stream_upsert(spark, landing, f"{root}/store", f"{root}/c2", max_files_per_trigger=1)
    got = {r.url: (r.title, r.response_id) for r in read_upserted(spark, f"{root}/store").collect()}
    assert got == {"u1": ("new", 1), "u2": ("t", 2)}


def test_empty_store_reads_as_empty(spark):
    store = KeyedArticleStore(spark, os.path.join(tempfile.mkdtemp(), "never-written"))
    assert store.latest().count() == 0
    assert store.store.read().columns == HEADLINES.fieldNames()
