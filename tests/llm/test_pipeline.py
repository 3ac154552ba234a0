"""The corpus pipeline on small rows made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from topicwire.session import work_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def packed_ids(spark, rows):
    folder = work_path(spark, "pipeline-test")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()}


def test_clean_texts_stay_and_others_go(spark):
    random.seed(8)
    clean = [" ".join(random.choices([f"{a}{b}er" for a in "bcdfglmnprst" for b in "aeiou"], k=90)) for _ in range(40)]
    copies = [clean[0], clean[1] + " end"]
    odd = [None, "", " \n", "123 !", "too short"]
    texts = clean + copies + odd
    rows = [(n, t, "en", None if n % 7 == 0 else "s", len(t or "")) for n, t in enumerate(texts)]
    assert packed_ids(spark, rows) == set(range(len(clean)))


def test_an_empty_table_gives_no_sequences(spark):
    assert packed_ids(spark, []) == set()


def test_predictions_decide_for_labelled_texts_too(spark):
    random.seed(9)
    syllables = {"xx": ["ka", "to", "mi"], "yy": ["ble", "str", "ough"], "zz": ["één", "wij", "zu"]}

    def written(lang, words=80):
        return " ".join("".join(random.choices(syllables[lang], k=3)) for _ in range(words))

    labelled = [(written(lang), lang) for _ in range(150) for lang in syllables]
    wrong = [(written("yy"), "xx"), (written("zz"), "yy")]
    unclear = [(" ".join(written(part, 300 // len(syllables[part][0])) for part in syllables), lang) for lang in ("xx", "yy", None)]
    texts = labelled + [(written("xx"), None)] + wrong + unclear
    docs = spark.createDataFrame([(n, t, lang, "s", len(t)) for n, (t, lang) in enumerate(texts)], SCHEMA)
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == set(range(len(labelled) + 1))


def test_unlabelled_and_rare_languages_stay_with_their_own_columns(spark):
    random.seed(10)
    common = [" ".join(random.choices(["kato", "mito", "tomi", "kaka"], k=40)) for _ in range(120)]
    rare = [" ".join(random.choices(["strough", "bleough", "oughstr"], k=40)) for _ in range(5)]
    rows = [(n, text, "xx" if n < 120 else "rare", 7.5, "own") for n, text in enumerate(common + rare)] + [(500, "12 !", "xx", 7.5, "own"), (501, None, None, 7.5, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    for labelled in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        kept = corpus_pipeline.known_language(spark, labelled, "")
        assert kept.columns == docs.columns
        assert {(r.doc_id, r.score, r.lang_pred) for r in kept.collect()} == {(n, 7.5, "own") for n in range(125)}
