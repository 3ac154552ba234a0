"""Stories against a comparison of all pairs of articles. Generated word lists are made up for the test."""

import random
from itertools import combinations

import pytest

from tests.support import assert_same_rows
from topicwire.operators import stories
from topicwire.plans import history
from topicwire.plans.common import corpus, headlines
from topicwire.session import stored


def groups(sets):
    """For each word set, the smallest position of its story."""
    root = list(range(len(sets)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(range(len(sets)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 5 * shared >= 3 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return [find(k) for k in range(len(sets))]


@pytest.mark.parametrize("paired", [4, 40])
def test_stories_equal_a_comparison_of_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(stories, "PAIRED_WORDS", paired)
    random.seed(6)
    words = [f"w{k}" for k in range(60)]
    bases = [random.sample(words, size) for size in (1, 2, 3, 4, 5, 8, 12, 20, 30, 50) for _ in range(4)]
    lists = [[], [], ["w1", "w1"]]
    for _ in range(400):  # parts of the lists above with some other words
        base = random.choice(bases)
        lists.append(random.sample(base, random.randint(len(base) * 2 // 3, len(base))) + random.sample(words, random.randint(0, len(base) // 4)))
    expected = groups([set(x) for x in lists])
    rows = stories.story_groups(spark.createDataFrame(list(enumerate(lists)), "at int, tokens array<string>")).collect()
    assert len(rows) == len(lists) and all((r.story is None) == (not r.tokens) for r in rows)
    first = {}
    for row in sorted(rows, key=lambda r: r["at"]):
        if row.tokens:
            assert first.setdefault(row.story, row["at"]) == expected[row["at"]]


def test_what_is_stored_follows_the_documents(spark, monkeypatch):
    found = []

    def counted(df, name):
        out = stored(df, name)
        found.append(out.count())
        return out

    monkeypatch.setattr(stories, "stored", counted)
    random.seed(8)
    words = [f"w{k}" for k in range(60)]
    lists = [random.sample(words, 17) for _ in range(600)]  # few of them alike, but all of frequent words
    lists += [words[:15] + random.sample(words[15:], 4) for _ in range(200)]  # one story
    rows = stories.story_groups(spark.createDataFrame(list(enumerate(lists)), "at int, tokens array<string>")).collect()
    assert len({r.story for r in rows if r["at"] >= 600}) == 1
    assert sum(found) <= 2 * len(lists) + len(words)


@pytest.mark.parametrize("part", [1, 7, 150])
def test_lists_in_parts_find_the_same_stories(spark, monkeypatch, part):
    monkeypatch.setattr(stories, "PAIRED_WORDS", 20)
    monkeypatch.setattr(stories, "PART_SETS", part * 10)
    monkeypatch.setattr(stories, "CELLS", part)
    random.seed(9)
    words = [f"w{k}" for k in range(30)]
    lists = [random.sample(words, random.randint(1, 14)) for _ in range(250)]
    expected, first = groups([set(x) for x in lists]), {}
    rows = stories.story_groups(spark.createDataFrame(list(enumerate(lists)), "at int, tokens array<string>")).collect()
    for row in sorted(rows, key=lambda r: r["at"]):
        assert first.setdefault(row.story, row["at"]) == expected[row["at"]]


def test_lists_hold_no_word_that_comes_before_theirs(spark, monkeypatch):
    monkeypatch.setattr(stories, "PAIRED_WORDS", 0)  # a list for each word
    random.seed(10)
    words = [f"w{k}" for k in range(30)]
    sets = spark.createDataFrame([(k, random.sample(words, 15)) for k in range(60)], "id long, _words array<string>")
    rows = stories._lists(sets).collect()
    assert rows and all(r.words[0] == r.list.word and r.words == sorted(r.words) for r in rows)
    assert {r.n for r in rows} == {15} and min(len(r.words) for r in rows) < 15


def test_documents_find_their_story_without_moving_words(spark):
    lists = [["a", "b"], ["b", "a", "a"], ['a","b'], ["a b"], ["a,b"], [], None, ["a", "b"], [None], ["null"]]
    docs = spark.createDataFrame(list(enumerate(lists)), "at int, tokens array<string>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = stories.story_groups(docs)
        plan = found._jdf.queryExecution().executedPlan().toString()
        story = {r["at"]: r.story for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(_digest" in plan and "hashpartitioning(_words" not in plan
    assert story[0] == story[1] == story[7] and story[5] is None and story[6] is None
    assert len({story[k] for k in (0, 2, 3, 4, 8, 9)}) == 6


def test_stories_of_stored_headlines(spark, odd):
    docs = [(r.source, r.url, set(r.tokens)) for r in corpus(spark, odd).collect()]
    seen = {}
    for r in headlines(spark, odd).collect():
        seen[r.source, r.url] = min(r.fetched_at, seen.get((r.source, r.url), r.fetched_at))
    members = {}
    for doc, root in zip(docs, groups([d[2] for d in docs])):
        members.setdefault(root, []).append((seen[doc[:2]], *doc[:2]))
    expected = [(source, url, time, *min(story)[1:], len(story), len({s for _, s, _ in story})) for story in members.values() for time, source, url in story]
    assert_same_rows(history.story_clusters(spark, odd).collect(), expected)
