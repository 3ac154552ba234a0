"""Input that is valid but rare: marks inside texts, odd names, old files, empty categories."""

import os

import pytest
from pyspark.sql import functions as F

from topicwire.functions.weights import parse_term_pairs, parse_weights, print_pairs
from topicwire.operators.clean import Cleaner, clean_tokens
from topicwire.operators.ordering import row_index
from topicwire.operators.stem import porter_stem
from topicwire.operators.topics import fit_topics, infer_topics, top_terms
from topicwire.schemas import ARTICLE_CSV
from topicwire.sources.exports import WORD_TYPES, read_article_csv, read_report, write_article_csv, write_report
from topicwire.sources.store import ArticleStore
from topicwire.streaming.ingest import ingest_feed_stream, read_ingested


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_row_index_is_dense_with_a_column_outside_the_order(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(300_000).select((F.col("id") * 7919 % 300_007).alias("k"), F.uuid().alias("other"))
        found = row_index(rows, [F.col("k")]).agg(F.countDistinct("row_index"), F.min("row_index"), F.max("row_index")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(found) == (300_000, 0, 299_999)


@pytest.mark.parametrize("text, expected", [
    ("[.5,1]", [0.5, 1.0]), ("[1., 2]", [1.0, 2.0]), ("[+0.5]", [0.5]), ("[01]", [1.0]), ("[ ]", []),
    ("[0.1,0.2] junk", None), ("[1,,2]", None), ("[a]", None), (None, None), ("[1e-05,1.0E-5]", [1e-5, 1e-5])])
def test_weight_lists(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(parse_weights("t")).first()[0] == expected


def test_printed_words_read_back(spark):
    words = ["a\\b", "it's \"so\"", "two\nlines", "it's", '"']
    pairs = [[(w, 0.5) for w in words]]
    df = spark.createDataFrame([pairs], "p array<struct<word:string,score:double>>")
    back = df.select(parse_term_pairs(print_pairs("p")).alias("p")).first().p
    assert [p.word for p in back] == words


def test_csv_and_store_keep_all_text(spark, tmp_path):
    texts = ["a\r\nb", "a\rb", "\\N", "\\\\N", "", None, ' "q" ', "~", "x"]
    rows = spark.createDataFrame([[t] * len(ARTICLE_CSV) for t in texts], ARTICLE_CSV)
    write_article_csv(rows, f"{tmp_path}/csv")
    key = lambda r: str(r[0])
    assert sorted(map(tuple, read_article_csv(spark, f"{tmp_path}/csv").collect()), key=key) == sorted(map(tuple, rows.collect()), key=key)
    stored = spark.createDataFrame([(t, t) for t in texts], "source string, title string")
    store = ArticleStore(spark, f"{tmp_path}/store", ["source", "title"])
    store.append(stored)
    assert all(r.source == r.title for r in store.read().collect())


def test_report_with_odd_categories_and_header_like_words(spark, tmp_path):
    rows = [(c, n, w, 0.5) for c in ("general news", "a:b", "50%", "x=y#") for n, w in enumerate(["rank", "x\nrank\ny", "plain"])]
    df = spark.createDataFrame(rows, "category string, rank int, word string, score double")
    write_report(df, f"{tmp_path}/r")
    back = read_report(spark, f"{tmp_path}/r", WORD_TYPES, {"category": "string"})
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_stream_takes_files_with_an_old_time(spark, tmp_path):
    responses = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "feed_responses.parquet")).where("size(articles) > 0")
    one, two = (responses.where(F.col("response_id") % 2 == k).coalesce(1) for k in (0, 1))
    for k, part in enumerate((one, two)):
        part.write.parquet(f"{tmp_path}/landing/{k}")
    for name in os.listdir(f"{tmp_path}/landing/1"):
        os.utime(f"{tmp_path}/landing/1/{name}", (1_000_000_000, 1_000_000_000))
    ingest_feed_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/t", f"{tmp_path}/c", pattern="*.parquet", max_files_per_trigger=1)
    assert read_ingested(spark, f"{tmp_path}/t").count() == responses.select(F.sum(F.size("articles"))).first()[0]


def test_many_stop_words_clean_like_few(spark):
    lemmas = spark.createDataFrame([("river",)], "lemma string")
    forms = spark.createDataFrame([], "form string, lemma string")
    stops = spark.createDataFrame([("all", w) for w in ("stone", "stone", "water", None)], "list_name string, word string")
    texts = spark.createDataFrame([("Rivers, stone water RIVER stone bridge",), ("stone",), (None,)], "text string")
    few, many = (clean_tokens(texts, Cleaner.from_tables(lemmas, forms, stops, limit=k)).select("text", "tokens").collect() for k in (10, 1))
    assert sorted(map(str, few)) == sorted(map(str, many))


@pytest.mark.parametrize("rows", [[], [(1, []), (2, [])]])
def test_topics_of_a_corpus_without_terms(spark, rows):
    model = fit_topics(spark.createDataFrame(rows, "id int, tokens array<string>"), ["id"], k=3)
    assert sorted(map(tuple, infer_topics(model).collect())) == [(i, [0.0] * 3) for i, _ in rows]
    assert top_terms(model).count() == 0


def test_stem_of_a_long_run():
    assert porter_stem("y" * 3001)
