"""Live trends, compacted stores and the jobs that judge models. All articles are made up for the test."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from topicwire.functions.weights import dominant_topic, parse_weights
from topicwire.operators.clean import Cleaner
from topicwire.operators.topics import fit_topics, infer_topics, save_model
from topicwire.plans import insights, models, storage
from topicwire.plans.common import categories, headlines, latest_articles
from topicwire.schemas import FEED_RESPONSE, HEADLINES
from topicwire.sources.store import CompactingArticleStore
from topicwire.streaming.trend import TopicTrend

TIME = dt.datetime(2017, 11, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    """A cleaner without stop words, and a stored model with its folder."""
    words = spark.createDataFrame([("goal",)], "lemma string")
    cleaner = Cleaner.from_tables(words, spark.createDataFrame([], "form string, lemma string"), spark.createDataFrame([], "list_name string, word string"))
    docs = [("s", str(k), random.Random(k).choices(["goal", "match", "phone", "chips"][k % 2 * 2:][:2] + ["news"], k=9)) for k in range(40)]
    tm = fit_topics(spark.createDataFrame(docs, "source string, url string, tokens array<string>"), ["source", "url"], partitions=1)
    folder = f"{tmp_path_factory.mktemp('models')}/one"
    save_model(tm, folder)
    return cleaner, tm, folder


def responses():
    """Twelve runs in which articles come back with other words, days or without a date."""
    random.seed(3)
    made = []
    for run in range(12):
        articles = []
        for _ in range(5):
            title = " ".join(random.choices(["goal", "match", "phone", "chips", "news", "unknown"], k=random.randint(0, 4)))
            day = random.choice(["2017-11-01", "2017-11-02", "2017-12-01", None])
            articles.append((None, title, "", random.choice(["u1", "u2", "u3", "u4", None]), None, day))
        made.append((run, run // 2, TIME + dt.timedelta(hours=run), random.choice("pq"), "ok", None, None, "top", articles))
    return made


@pytest.mark.parametrize("order", ["forward", "backward"])
def test_live_trend_counts_last_versions_in_any_order(spark, tmp_path, scored, order):
    cleaner, tm, folder = scored
    members = spark.createDataFrame([("x", "p"), ("y", "p"), ("y", "q"), ("z", "q")], "category string, source string")
    made, landing = responses(), f"{tmp_path}/landing"
    names = [f.name for f in FEED_RESPONSE.fields]
    order_of = ["response_id", "batch_id", "fetched_at", "source", "status", "code", "message", "sort_by", "articles"]

    def land(some):
        rows = [tuple(dict(zip(order_of, r))[n] for n in names) for r in some]
        spark.createDataFrame(rows, FEED_RESPONSE).coalesce(1).write.mode("append").parquet(landing)

    ordered = made if order == "forward" else made[::-1]
    for part in (ordered[:5], ordered[5:9], ordered[9:]):
        land(part)
        TopicTrend(spark, f"{tmp_path}/trend", {"x": folder, "y": folder, "z": None}, members, cleaner).update(landing)
    trend = TopicTrend(spark, f"{tmp_path}/trend", {"x": folder, "y": folder, "z": None}, members, cleaner)
    trend.update(landing)  # a restart with nothing new
    last = {}
    for response, _, _, source, *_, articles in made:
        last.update({(source, url): (title, day) for _, title, _, url, _, day in articles if url})
    kept = [(source, url, title.split(), dt.date.fromisoformat(day)) for (source, url), (title, day) in last.items() if day]
    weights = {(r.source, r.url): r.weights for r in infer_topics(tm, spark.createDataFrame([k[:3] for k in kept], "source string, url string, tokens array<string>")).collect()}
    expected = []
    for category, source in [("x", "p"), ("y", "p"), ("y", "q"), ("z", "q")]:
        for date in {k[3] for k in kept if k[0] == source}:
            docs = [weights[k[:2]] if category != "z" else [0.0] * 10 for k in kept if k[0] == source and k[3] == date]
            expected += [(category, date, source, t, len(docs), sum(any(d) for d in docs), sum(d[t] for d in docs)) for t in range(10)]
    assert_same_rows(trend.read().collect(), expected)


def test_compaction_keeps_the_store_and_survives_interruptions(spark, tmp_path, monkeypatch):
    random.seed(4)
    rows = [(random.choice("pq"), None, random.choice(["", None, "a", "b"]), None, random.choice(["u1", "u2", "u3", None]), None, None, run, TIME)
            for run in range(6) for _ in range(8)]
    rows = [tuple(dict(zip(["source", "author", "title", "description", "url", "urltoimage", "publishedat", "batch_id", "fetched_at"], r))[f.name]
                  for f in HEADLINES.fields) for r in rows]
    runs = [spark.createDataFrame([r for r in rows if r[HEADLINES.fieldNames().index("batch_id")] == run], HEADLINES) for run in range(6)]
    plain, compacted = (CompactingArticleStore(spark, f"{tmp_path}/{name}") for name in ("plain", "compacted"))
    assert compacted.latest().count() == 0
    for run in (0, 1, 4, 2, 5, 3, 4):
        plain.merge(runs[run])
        compacted.merge(runs[run])
        before = compacted.latest().collect()

        def stop(number, folder):
            raise OSError("stopped before the switch")

        with monkeypatch.context() as patch:
            patch.setattr(compacted, "_switch", stop)
            with pytest.raises(OSError):
                compacted.compact()
        assert_same_rows(compacted.latest().collect(), before)
        for _ in range(2):
            compacted.compact()
            assert_same_rows(compacted.versions().collect(), before)
    assert_same_rows(compacted.latest().collect(), plain.latest().collect())


def test_runs_merged_together_stay_apart_in_the_store(spark, odd, tmp_path):
    store, rows = CompactingArticleStore(spark, f"{tmp_path}/store"), headlines(spark, odd).where("url is not null")
    store.merge(rows)
    runs = {f"run={r.batch_id}" for r in rows.select("batch_id").distinct().collect()}
    assert {f.name for f in (tmp_path / "store" / "versions-0").iterdir() if f.is_dir()} == runs and len(runs) > 1
    assert_same_rows(store.versions().collect(), rows.select(store.columns).collect())


def test_compacted_headlines_equal_the_keyed_store(spark, odd):
    assert_same_rows(storage.article_store_compact(spark, odd).collect(), storage.article_upsert_latest(spark, odd).collect())


def test_wide_report_with_dominant_topics(spark, odd):
    found = storage.wide_report_dominant(spark, odd)
    assert found.columns[5:8] == ["source", "dominant_topic", "topic0"]
    assert_same_rows(found.select("dominant_topic").collect(), found.select(dominant_topic(parse_weights("probs"))).collect())
    assert_same_rows(found.drop("dominant_topic").collect(), storage.report_tables_export(spark, odd).collect())


def test_numbers_of_topics_are_compared_on_later_headlines(spark, odd):
    rows = insights.topic_number_search(spark, odd, numbers=(2, 4)).collect()
    names = {r.category for r in rows}
    assert {(r.category, r.k) for r in rows} == {(name, k) for name in names for k in (2, 4)} and names
    for name in names:
        own = [r for r in rows if r.category == name]
        assert len({(r.n_train, r.n_heldout, r.n_tokens) for r in own}) == 1 and all(r.n_train and r.n_heldout and r.n_tokens for r in own)
        assert [r for r in own if r.best] == [min(own, key=lambda r: (r.perplexity, r.k))] and all(r.perplexity >= 1 for r in own)
    assert insights.topic_number_search(spark, odd, TIME.replace(year=2030), (2,)).count() == 0


def test_topics_show_the_headlines_that_weigh_most(spark, odd, monkeypatch):
    scored = []

    def recorded(tm):
        weights = infer_topics(tm).checkpoint()
        scored.append(weights.collect())
        return weights

    monkeypatch.setattr(insights, "infer_topics", recorded)
    rows = insights.topic_headlines(spark, odd, n=3).collect()
    expected = []
    for docs in scored:
        for topic in range(10):
            heaviest = sorted((-d.weights[topic], d.source, d.url) for d in docs if any(d.weights))[:3]
            expected += [(topic, k, source, url, -weight) for k, (weight, source, url) in enumerate(heaviest, 1)]
    assert expected
    assert_same_rows([(r.topic_id, r["rank"], r.source, r.url, r.weight) for r in rows], expected)
    titles = {(r.source, r.url): r.title for r in storage.article_upsert_latest(spark, odd).collect()}
    assert all(r.title == titles[r.source, r.url] for r in rows)


def test_titles_are_found_without_moving_all_articles(spark, sf001, monkeypatch):
    found = spark.createDataFrame([("x", 0, 1, "s", "u", 0.5)], "category string, topic_id int, rank int, source string, url string, weight double").checkpoint()
    read = []
    monkeypatch.setattr(insights, "for_each_category", lambda *_: found)
    monkeypatch.setattr(insights, "latest_articles", lambda df: read.append(df) or latest_articles(df))
    insights.topic_headlines(spark, sf001)
    plan = read[0]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
