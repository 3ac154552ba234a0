"""The corpus jobs over the ``documents`` table, each a function of ``(spark, data_dir)``.

Vocabulary files come from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import table_path, work_path
from . import fingerprint_trees, language, licenses, merges, near_duplicates, packing, personal_data, quality, secrets, shards
from .tokens import with_token_ids

SEQUENCE_TOKENS = 1024
PACKING_END_ID = 2
TRAINING_ORDER_KEY = 20_240_229


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def detect_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text, from a network trained on three quarters of the labelled ones.

    Columns: doc_id, held_out (not used for training), lang_pred, score.
    """
    docs = documents(spark, data_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    network = language.fit_languages(docs.where(~held_out), "doc_id")
    return language.with_language(docs.select("doc_id", "text"), network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each text names or quotes, so that texts can be used as their terms allow.

    Columns: doc_id, n_licenses (places), licenses (different ones, by name), spans (license:start:end by start).
    """
    found = licenses.with_licenses(documents(spark, data_dir).select("doc_id", "text"), licenses="found")
    spans = F.transform("found", lambda s: F.struct(s["license"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", F.size("found").cast("long").alias("n_licenses"),
                        F.array_join(F.array_sort(F.array_distinct("found.license")), ",").alias("licenses"), _written(spans).alias("spans"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every text, and whether it passes the fixed and the adaptive quality rules."""
    return quality.judged(documents(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of texts that share at least 80 % of their word pairs; one of each group is kept."""
    return near_duplicates.near_duplicates(documents(spark, data_dir), shingle_words=2)


def group_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of texts whose fingerprints of word triples differ in at most two bits.

    Columns: doc_id, fingerprint (in hexadecimal digits), component_id (the smallest doc_id of the group).
    """
    groups = fingerprint_trees.fingerprint_groups(documents(spark, data_dir), shingle_words=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes every text, decodes the ids again, and returns counts and digests of both."""
    vocabulary = merges.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    coded = with_token_ids(documents(spark, data_dir).select("doc_id", "text"), vocabulary, decoded="decoded")
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs the tokens of all texts into as few sequences of 1024 as best-fit finds."""
    vocabulary = merges.read_tokenizer_json(tokenizer_file("byte_bpe_50k.json"))
    return packing.packed_documents(documents(spark, data_dir), vocabulary, PACKING_END_ID, SEQUENCE_TOKENS)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every text, from a new ledger: each different text is scanned once."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    ledger = secrets.SecretLedger(spark, work_path(spark, "secret-ledger"))
    ledger.scan(docs)
    base = F.filter("spans", lambda s: s["rank"] < len(secrets.BASE_RULES))
    counts = [F.size(F.filter("spans", _of(rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in secrets.BASE_RULES]
    return ledger.with_spans(docs).select("doc_id", *counts, F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"),
                                          _written(F.col("spans")).alias("spans"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every text."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = personal_data.with_personal_data(docs, personal_data.fit_personal_data(docs, "doc_id"))
    every = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        F.array_position(F.lit(list(personal_data.KINDS)), s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    counts = [F.size(F.filter("base", _of(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("base")).cast("binary"), 256).alias("base_sha256"), _written(every).alias("spans"))


def write_training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all texts as token sequences in a shuffled training order and returns each sequence's place."""
    vocabulary = merges.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    end_id = len(vocabulary.tokens)
    sequences = shards.token_sequences(documents(spark, data_dir), vocabulary, end_id, SEQUENCE_TOKENS)
    return shards.write_shards(sequences, TRAINING_ORDER_KEY, shards.id_type(vocabulary).itemsize).sequences
