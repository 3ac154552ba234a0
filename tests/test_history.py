"""Versions of headlines and gaps in the collection. All rows are made up for the test."""

import datetime as dt
import itertools
import random

from tests.support import assert_same_rows
from topicwire.operators.history import collection_gaps, text_versions

START = dt.datetime(2017, 11, 1, tzinfo=dt.timezone.utc)


def test_versions_of_an_article_that_spans_many_ranges(spark):
    random.seed(5)
    texts = [(None, ""), ("", None), (None, None), ("a", "b")]
    rows = [("p" if k % 9 else "q", "u", k, *random.choice(texts[:2] if k < 150 else texts), START + dt.timedelta(minutes=k % 70)) for k in range(600)]
    expected = []
    for source in "pq":
        runs = itertools.groupby((r for r in rows if r[0] == source), key=lambda r: r[3:5])
        for version, (text, run) in enumerate(runs, 1):
            times = [r[5] for r in run]
            expected.append((source, "u", version, *text, min(times), max(times)))
    schema = "source string, url string, run long, title string, description string, fetched_at timestamp"
    shuffled = random.sample(rows + rows[::3], len(rows) + len(rows[::3])) + [("p", None, 1, "x", "y", START)]
    for segments in (1, 13):
        found = text_versions(spark.createDataFrame(shuffled, schema), ["source", "url"], ["run"], ["title", "description"], n_segments=segments)
        assert_same_rows(found.collect(), expected)


def test_gaps_lie_within_the_period_of_all_fetches(spark):
    def fetch(day, source, status, code=None):
        return START + dt.timedelta(days=day, hours=23), source, status, code

    rows = [fetch(0, "other", "error"), fetch(2, "a", "ok"), fetch(3, "a", "error", "b"), fetch(3, "a", "error", "B"), fetch(3, "a", "OK", "b"),
            fetch(4, "a", None), fetch(5, "a", "error", "late"), fetch(5, "a", "ok"), fetch(6, "other", "ok")]
    outlets = spark.createDataFrame([("a", True), ("never", True), ("other", False), ("unsure", None)], "source string, collected boolean")
    schema = "fetched_at timestamp, source string, status string, code string"
    day = [START.date() + dt.timedelta(days=k) for k in range(7)]
    assert_same_rows(collection_gaps(spark.createDataFrame(rows, schema), outlets).collect(), [
        ("a", day[0], day[1], 2, 0, []), ("a", day[3], day[4], 2, 4, ["B", "b"]), ("a", day[6], day[6], 1, 0, []), ("never", day[0], day[6], 7, 0, [])])
    assert collection_gaps(spark.createDataFrame([], schema), outlets).count() == 0
