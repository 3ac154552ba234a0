"""Rising words, words of chart points, coherence and topic matching against plain versions. All headlines are made up for the test."""

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from topicwire.operators import words
from topicwire.operators.matching import heaviest_pairs, match_topics

START = dt.date(2017, 10, 28)
SCHEMA = "category string, published_date date, source string, tokens array<string>"


@pytest.fixture(scope="module")
def headlines():
    random.seed(1)
    days = [0, 1, 2, 3, 5, 20, 27, 35, None]
    return [(random.choice("xy"), None if (day := random.choice(days)) is None else START + dt.timedelta(day), random.choice("pq"),
             random.choices(["storm", "vote", "goal", "chip", "bank", "Éclair", "tax"], weights=[9, 5, 3, 2, 1, 1, 1], k=random.randint(0, 6))) for _ in range(400)]


def test_rising_words(spark, headlines):
    dated = [(date, set(tokens)) for _, date, _, tokens in headlines if date]
    expected = []
    for date in {d for d, _ in dated}:
        today = [t for d, t in dated if d == date]
        before = [t for d, t in dated if 1 <= (date - d).days <= 7]
        if before:
            rises = []
            for word in set().union(*today):
                n = sum(word in t for t in today)
                week = sum(word in t for t in before) / len(before)
                rises.append((-round(n / len(today) - week, 9), word, n, n / len(today), week))
            rises = sorted(r for r in rises if r[0] < 0)[:3]
            expected += [(date, k, word, n, day, week, -rise) for k, (rise, word, n, day, week) in enumerate(rises, 1)]
    found = words.rising_words(spark.createDataFrame(headlines, SCHEMA), 3).select("published_date", "rank", "word", "n_docs", "day_share", "week_share", "rise")
    assert expected
    assert_same_rows(found.collect(), expected)


def test_words_of_chart_points(spark, headlines):
    expected = []
    for category, date, source in {h[:3] for h in headlines if h[1] and h[1].month == 11}:
        corpus = [set(t) for c, _, _, t in headlines if c == category]
        counts = Counter(w for *point, t in headlines if tuple(point) == (category, date, source) for w in t)
        scores = sorted((-round(n * math.log((len(corpus) + 1) / (sum(w in t for t in corpus) + 1)), 6), w, n) for w, n in counts.items())
        expected += [(category, date, source, k, w, n, -score) for k, (score, w, n) in enumerate(scores[:4], 1)]
    found = words.point_words(spark.createDataFrame(headlines, SCHEMA), F.month("published_date") == 11, 4)
    assert_same_rows(found.select("category", "published_date", "source", "rank", "word", "count", "score").collect(), expected)


def test_coherence_of_topics(spark, headlines):
    lists = {("x", 0): ["storm", "vote", "storm", "missing", "tax"], ("x", 1): ["goal"], ("y", 0): ["missing"], ("z", 3): ["storm", "vote"], ("y", 2): ["bank", "Éclair", "chip"]}
    expected = []
    for (category, topic), listed in lists.items():
        corpus = [set(t) for c, _, _, t in headlines if c == category]
        distinct = list(dict.fromkeys(listed))
        found = [w for w in distinct if any(w in t for t in corpus)]
        scores = [math.log((sum({v, w} <= t for t in corpus) + 1) / sum(v in t for t in corpus)) for v, w in itertools.combinations(found, 2)]
        expected.append((category, topic, len(distinct), len(found), sum(scores) / len(scores) if scores else None))
    rows = [(*key, rank, word) for key, listed in lists.items() for rank, word in enumerate(listed)]
    topics = spark.createDataFrame(rows, "category string, topic_id int, rank int, word string")
    assert_same_rows(words.topic_coherence(topics, spark.createDataFrame(headlines, SCHEMA)).collect(), expected)


def test_pairs_share_as_much_as_possible():
    generator = np.random.default_rng(2)
    for _ in range(300):
        weights = generator.integers(0, 5, generator.integers(1, 6, 2))
        wide = weights if weights.shape[0] <= weights.shape[1] else weights.T
        best = max(sum(wide[r, c] for r, c in enumerate(columns)) for columns in itertools.permutations(range(wide.shape[1]), wide.shape[0]))
        pairs = heaviest_pairs(weights)
        assert sum(weights[r, c] for r, c in pairs) == best and all(weights[r, c] > 0 for r, c in pairs)
        assert len({r for r, _ in pairs}) == len({c for _, c in pairs}) == len(pairs)


def test_topics_without_shared_words_stay_alone(spark):
    schema = "category string, topic_id int, words array<string>"
    new = spark.createDataFrame([("x", 0, ["b", "a", "a"]), ("x", 1, ["a", "b", "c"]), ("x", 2, ["d"]), ("y", 0, ["a"])], schema)
    earlier = spark.createDataFrame([("x", 4, ["a", "b"]), ("x", 7, ["c"]), ("z", 0, ["a"])], schema)
    rows = {(r.category, r.topic_id): (r.earlier_topic_id, r.shared_words) for r in match_topics(new, earlier).collect()}
    assert rows == {("x", 0): (4, ["a", "b"]), ("x", 1): (7, ["c"]), ("x", 2): (None, []), ("y", 0): (None, [])}
