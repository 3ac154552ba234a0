"""Forward fill and row index over a whole table, compared with pandas on generated data."""

import pandas as pd
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from topicwire.operators.ordering import forward_fill, row_index

ROW = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 20),
                st.one_of(st.none(), st.sampled_from(["x", "y", "", "junk"])),
                st.one_of(st.none(), st.sampled_from(["s1", "s2"])))


def _pandas_fill(rows):
    pdf = pd.DataFrame(rows, columns=["cat", "k", "v", "w"])
    pdf = pdf.sort_values(["cat", "k", "v", "w"], na_position="first", kind="mergesort")
    pdf[["v", "w"]] = pdf.groupby("cat")[["v", "w"]].ffill()
    return sorted(pdf.itertuples(index=False, name=None), key=str)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=60), segments=st.sampled_from([1, 2, 5, 9]))
def test_forward_fill_matches_pandas(spark, rows, segments):
    df = spark.createDataFrame(rows, "cat string, k int, v string, w string")
    order = [F.col(c).asc_nulls_first() for c in ("k", "v", "w")]
    out = forward_fill(df, ["v", "w"], order, ["cat"], n_segments=segments)
    got = sorted([tuple(r) for r in out.collect()], key=str)
    exp = [tuple(None if pd.isna(x) else x for x in r) for r in _pandas_fill(rows)]
    assert got == sorted(exp, key=str)


def test_fill_example(spark):
    df = spark.createDataFrame([(1, None), (2, "a"), (3, None), (4, None), (5, "b")], "k int, v string")
    out = forward_fill(df, ["v"], [F.col("k").asc()], n_segments=3).orderBy("k")
    assert [r.v for r in out.collect()] == [None, "a", "a", "a", "b"]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=60), segments=st.sampled_from([1, 3, 8]))
def test_row_index_is_dense_and_ordered(spark, rows, segments):
    df = spark.createDataFrame(rows, "cat string, k int, v string, w string")
    order = [F.col(c).asc_nulls_first() for c in ("k", "v", "w")]
    out = row_index(df, order, ["cat"], n_segments=segments).collect()
    by_cat = {}
    for r in out:
        by_cat.setdefault(r.cat, []).append(r)
    for cat, rs in by_cat.items():
        rs.sort(key=lambda r: r.row_index)
        assert [r.row_index for r in rs] == list(range(len(rs)))
        keys = [((r.k), (r.v is not None, r.v or ""), (r.w is not None, r.w or "")) for r in rs]
        assert keys == sorted(keys)


def test_empty_table(spark):
    df = spark.createDataFrame([], "cat string, k int, v string, w string")
    order = [F.col("k").asc_nulls_first()]
    assert forward_fill(df, ["v", "w"], order, ["cat"], n_segments=4).count() == 0
    assert row_index(df, order, ["cat"], n_segments=4).count() == 0


def test_layout_join_without_words(spark):
    from topicwire.operators.joins import row_index_full_join
    report = spark.createDataFrame([(0, 7), (1, 8)], "row_index bigint, doc_id bigint")
    words = spark.createDataFrame([], "rank int, word string, score double")
    got = sorted((r.row_index, r.doc_id, r.word) for r in row_index_full_join(report, words).collect())
    assert got == [(0, 7, None), (1, 8, None)]
    few = spark.createDataFrame([(0,)], "row_index bigint").withColumn("doc_id", F.lit(1).cast("bigint"))
    many = spark.createDataFrame([(i, f"w{i}", 0.1) for i in range(3)], "rank int, word string, score double")
    got = sorted((r.row_index, r.doc_id, r.word) for r in row_index_full_join(few, many).collect())
    assert got == [(0, 1, "w0"), (1, None, "w1"), (2, None, "w2")]
