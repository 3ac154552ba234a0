"""The corpus pipeline: from raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, data_dir)``, works on all that the one before it
kept, and returns documents with the same columns. The last returns the places of
all token pieces in packed sequences. Between stages the documents are stored, so
a run can be followed and a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from topicwire.llm import jobs, language, merges, near_duplicates, packing, quality, secrets
from topicwire.session import stored, work_path

LEAST_SCORE = 0.5  # of the predicted language; from here on a prediction counts against a label
COMMON_LABEL = 50  # texts with a label from which on predictions may overrule it


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts without letters, those whose language is unclear, and those in another language than their label.

    A label with few texts is trusted, as the network has hardly seen its language. Without any
    labels there is no network, and all texts with a letter stay.
    """
    network = language.fit_languages(docs, "doc_id")
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    counted = docs.where(F.col("lang").isin(network.languages)).groupBy("lang").agg(F.count("*").alias("texts"))
    common = [row.lang for row in counted.where(F.col("texts") >= COMMON_LABEL).collect()]
    own = {name: f"_own_{name}" for name in ("lang_pred", "score") if name in docs.columns}
    judged = language.with_language(docs.withColumnsRenamed(own), network)
    agreed = (F.col("score") >= LEAST_SCORE) & F.coalesce(F.col("lang") == F.col("lang_pred"), F.lit(True))
    trusted = F.coalesce(~F.col("lang").isin(common), F.lit(False))
    kept = judged.where((F.col("lang_pred") != language.UNDETERMINED) & (agreed | trusted))
    return kept.select(*(F.col(own.get(name, name)).alias(name) for name in docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the texts that pass the quality rules."""
    return docs.join(quality.judged(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one text of each group of near-duplicates, compared by runs of five words."""
    return docs.join(near_duplicates.near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def secrets_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces each secret by its kind in brackets; texts without secrets stay as they are."""
    ledger = secrets.SecretLedger(spark, work_path(spark, "secret-ledger"))
    ledger.scan(docs)
    found = ledger.with_spans(docs, spans="_secrets")
    text = secrets.without_spans(F.col("text"), F.col("_secrets"))
    length = F.when(F.size("_secrets") > 0, F.length(text)).otherwise(F.col("n_chars"))
    return found.withColumns({"text": text, "n_chars": length.cast("long")}).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the tokens of the remaining texts into full-length sequences."""
    vocabulary = merges.read_tokenizer_json(jobs.tokenizer_file("byte_bpe_50k.json"))
    return packing.packed_documents(docs, vocabulary, jobs.PACKING_END_ID, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("secrets", secrets_removed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``data_dir``."""
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
