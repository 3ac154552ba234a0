"""The fit by blocks of documents against the same rounds on one dense table. The weights are made up for the test."""

import weakref

import numpy as np
import pyarrow as pa
import pytest

from topicwire.operators.topic_fit import BLOCK_DOCS, TERM_RANGE, _added, expected_shares, fit_by_em, weigh_documents
from topicwire.operators.topics import CountVectorizerModel, _entries, fit_topics


def test_fit_equals_rounds_on_a_dense_table(spark):
    random = np.random.default_rng(3)
    table = random.integers(0, 4, (50, 12)).astype(float)
    table[7] = 0  # a document without weights
    docs = [(np.flatnonzero(row).tolist(), row[row > 0].tolist()) for row in table]
    fitted = fit_by_em(spark.createDataFrame(docs, "ids array<int>, weights array<double>").coalesce(1), 12, 3, 5, 42, 6.0, 1.1)
    place = np.nonzero(table)
    shares = np.zeros((50, 12, 3))
    shares[place] = np.random.default_rng([42, 0]).random((len(place[0]), 3))
    for left in range(5, -1, -1):
        counts = table[:, :, None] * shares / np.maximum(shares.sum(axis=2, keepdims=True), 1e-300)
        terms, of_doc = counts.sum(axis=0), counts.sum(axis=1)
        shares = (table > 0)[:, :, None] * ((terms + 0.1) / (terms.sum(axis=0) + 1.2))[None] * (of_doc + 5)[:, None]
    assert fitted == pytest.approx(terms, rel=1e-4)


def test_weights_do_not_depend_on_other_documents():
    shares = expected_shares(np.random.default_rng(5).random((20, 4)) * 30)
    ids, weight, lengths = np.arange(20), np.linspace(1, 9, 20), np.array([3, 0, 12, 5])
    together = weigh_documents(ids, weight, lengths, shares, 6.0)
    assert together[1].tolist() == [0] * 4 and together.sum(axis=1) == pytest.approx([1, 0, 1, 1])
    assert together[2] == pytest.approx(weigh_documents(ids[3:15], weight[3:15], lengths[2:3], shares, 6.0)[0])


def test_sums_are_added_as_they_come_in():
    held = []

    def parts():
        for k in range(50):
            sums = np.full((2, 3), float(k))
            held.append(weakref.ref(sums))
            yield k % 2, (np.array([k % 2, 7]), sums)
            del sums
            assert sum(ref() is not None for ref in held) <= 2  # earlier parts are gone

    totals = dict(_added(parts()))
    assert sorted(totals) == [0, 1] and all(t.shape == (TERM_RANGE, 3) for t in totals.values())
    assert totals[0][7].tolist() == [600] * 3 and totals[1][1].tolist() == [625] * 3 and totals[1].sum() == 3750


def test_documents_of_several_blocks_weigh_as_alone():
    shares, n = expected_shares(np.random.default_rng(6).random((9, 3)) * 20), 2 * BLOCK_DOCS + 5
    lengths = np.arange(n) % 4
    ids = np.arange(lengths.sum()) % 9
    weight, ends = 1.0 + ids, np.cumsum(lengths)
    together = weigh_documents(ids, weight, lengths, shares, 6.0)
    assert together.shape == (n, 3)
    for k in (0, 3, BLOCK_DOCS - 1, BLOCK_DOCS + 1, n - 1):
        own = slice(ends[k] - lengths[k], ends[k])
        assert together[k] == pytest.approx(weigh_documents(ids[own], weight[own], lengths[k:k + 1], shares, 6.0)[0])


def test_terms_of_documents_are_counted_in_order():
    tokens = pa.array([["b", "x", "a", "b"], [], None, ["x"], ["c", None]])
    ids, counts, lengths = _entries(tokens, pa.array(["a", "b", "c"]))
    assert (ids.tolist(), counts.tolist(), lengths.tolist()) == ([0, 1, 2], [1, 2, 1], [2, 0, 0, 0, 1])


def test_terms_are_not_handed_over_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(CountVectorizerModel, "from_vocabulary", None)  # it takes a call per term
    docs = spark.createDataFrame([(1, ["goal", "goal", "match"]), (2, ["chip"])], "id int, tokens array<string>")
    model = fit_topics(docs, ["id"], k=2, partitions=1)
    assert model.terms == ["goal", "chip", "match"] and model.idf == pytest.approx([np.log(1.5)] * 3)
    assert model.topics.sum(axis=1) == pytest.approx(np.log(1.5) * np.array([2, 1, 1]))
