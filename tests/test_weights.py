"""Printed weights and topic-term pairs: parsing, printing and round trips."""

from hypothesis import HealthCheck, given, settings, strategies as st

from topicwire.functions.dates import parse_date
from topicwire.functions.weights import dominant_topic, format_weights, parse_term_pairs, parse_weights, \
    print_pairs


def test_parse_weights_forms(spark):
    df = spark.createDataFrame([("[0.1,1e-05, 0.25]",), ("[1.0E-5,2]",), ("[]",), ("junk",), (None,), ("[0.1,]",)],
                               "p string")
    got = [r.w for r in df.select(parse_weights("p").alias("w")).collect()]
    assert got == [[0.1, 1e-05, 0.25], [1e-05, 2.0], [], None, None, None]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(min_value=0, max_value=1, allow_nan=False), max_size=12))
def test_format_then_parse_is_exact(spark, ws):
    df = spark.createDataFrame([(ws,)], "w array<double>")
    out = df.select(format_weights("w").alias("p")).select("p", parse_weights("p").alias("back")).first()
    assert out.back == ws and " " not in out.p


def test_dominant_topic_ties_and_zeros(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2],), ([0.0, 0.0],), ([],), (None,), ([0.1, 0.9],)], "w array<double>")
    assert [r.d for r in df.select(dominant_topic("w").alias("d")).collect()] == [0, None, None, None, 1]


def test_pairs_round_trip(spark):
    text = "[('phone', 0.5), ('chip', 1e-05), (\"it's\", 1.0E-5), ('naïveté', 0.25), ('phone', 0.1)]"
    df = spark.createDataFrame([(text,)], "t string").select(parse_term_pairs("t").alias("p"))
    pairs = [(x.word, x.score) for x in df.first().p]
    assert pairs == [("phone", 0.5), ("chip", 1e-05), ("it's", 1e-05), ("naïveté", 0.25), ("phone", 0.1)]
    again = df.select(parse_term_pairs(print_pairs("p")).alias("q")).first().q
    assert [(x.word, x.score) for x in again] == pairs


def test_parse_date_forms(spark):
    cases = {"2017-11-30T23:30:00-05:00": "2017-11-30", "2017-11-5 1:02": "2017-11-05", "2017-11-05": "2017-11-05",
             "2017-13-01T00:00:00Z": None, "2017-11-31": None, "junk": None, "": None, "2017/11/14 09:12": None,
             "1510650000": None, "Tue, 14 Nov 2017 09:12:00 GMT": None, "2017-11-123": None}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r.t: (str(r.d) if r.d else None) for r in df.select("t", parse_date("t").alias("d")).collect()}
    assert got == {**cases, None: None}


def test_selection_as_list_or_table(spark):
    import datetime as dt
    from topicwire.operators.joins import selection_filter
    rows = [(dt.date(2017, 11, 4), "a", 1.0), (dt.date(2016, 11, 4), "a", 2.0), (dt.date(2017, 11, 5), "a", 3.0),
            (dt.date(2017, 11, 4), "b", 4.0)]
    df = spark.createDataFrame(rows, "published_date date, source string, weight double")
    pts = [(11, 4, "a"), (11, 4, "a")]
    by_list = sorted(r.weight for r in selection_filter(df, pts).collect())
    by_table = sorted(r.weight for r in selection_filter(
        df, spark.createDataFrame(pts, "month int, day int, source string")).collect())
    assert by_list == by_table == [1.0, 2.0]
    assert selection_filter(df, []).count() == 4
    assert selection_filter(df, spark.createDataFrame([], "month int, day int, source string")).count() == 4


def _py_written_date(text):
    import datetime as dt
    import re
    if text is None:
        return None
    m = re.match(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?![0-9])", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


DATEISH = st.builds(
    lambda y, m, d, sep, tail: f"{y}{sep}{m}{sep}{d}{tail}",
    st.integers(1000, 9999).map(str), st.integers(0, 13).map(lambda v: str(v).zfill(st_pad(v))),
    st.integers(0, 32).map(str), st.sampled_from(["-", "-", "/", " "]),
    st.sampled_from(["", "T10:00:00Z", " 9:02", "7", "+05:30", "x"]))


def st_pad(v):
    return 2 if v % 2 else 1


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(DATEISH, st.text(max_size=12)), min_size=1, max_size=20))
def test_parse_date_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date("t").alias("d")).collect()]
    assert got == [_py_written_date(t) for t in texts]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(min_value=0, max_value=1, allow_nan=False, allow_subnormal=False), max_size=12),
       st.booleans())
def test_parse_python_printed_lists(spark, ws, spaced):
    text = str(ws) if spaced else "[" + ",".join(repr(w) for w in ws) + "]"
    df = spark.createDataFrame([(text,)], "p string")
    assert df.select(parse_weights("p").alias("w")).first().w == ws
