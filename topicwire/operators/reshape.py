"""Reshaping topic weights and topic terms between printed, wide and long forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ..functions.weights import parse_term_pairs, parse_weights


def topic_columns(df: DataFrame, weights: str = "probs", k: int = 10, prefix: str = "topic") -> DataFrame:
    """Adds ``topic0..topic{k-1}``: item N of the printed weights, null where missing.

    Each row keeps its own weights, so no join is involved.
    """
    w = parse_weights(weights)
    return df.select("*", *[F.get(w, i).alias(f"{prefix}{i}") for i in range(k)])


def topic_weights_long(df: DataFrame, keep: Sequence[str], weights: str = "probs",
                       parsed: bool = False) -> DataFrame:
    """One row per input row and list position: ``keep`` columns, ``topic``, ``weight``.

    Rows whose weights are null or empty give no row.
    """
    w = F.col(weights) if parsed else parse_weights(weights)
    return df.select(*keep, F.posexplode(w).alias("topic", "weight")) \
        .withColumn("topic", F.col("topic").cast("int"))


def explode_terms(df: DataFrame, keep: Sequence[str] = ("category", "topic_id"),
                  text: str = "term_weights") -> DataFrame:
    """One row per printed (word, score) pair: ``keep``, ``rank`` (0-based), ``word``, ``score``."""
    return df.select(*keep, F.posexplode(parse_term_pairs(text)).alias("rank", "pair")) \
        .select(*keep, F.col("rank").cast("int").alias("rank"),
                F.col("pair.word").alias("word"), F.col("pair.score").alias("score"))


def lookup_terms(ranked: DataFrame, vocab: DataFrame) -> DataFrame:
    """Adds ``word`` to ranked term indices through the vocabulary; an unknown index gives null.

    The vocabulary is capped in size, so adaptive execution can broadcast it.
    """
    v = vocab.select(F.col("term_id").alias("__tid"), F.col("term").alias("word"))
    return ranked.join(v, ranked["term_id"] == v["__tid"], "left").drop("__tid")


def ranked_lists(df: DataFrame, by: Sequence[str], rank: str, fields: Sequence[str]) -> DataFrame:
    """Per group, ``fields`` collected as arrays in ``rank`` order (one array per field)."""
    items = F.array_sort(F.collect_list(F.struct(rank, *fields)))
    grouped = df.groupBy(*by).agg(items.alias("__items"))
    return grouped.select(*by, *[F.transform("__items", _field(f)).alias(f) for f in fields])


def _field(name: str):
    return lambda x: x[name]


def zip_triples(ids: str, words: str, scores: str):
    """(term_id, word, score) triples in order, cut to the shortest of the three lists."""
    n = F.least(F.size(ids), F.size(words), F.size(scores))
    z = F.arrays_zip(F.slice(ids, 1, n).alias("term_id"), F.slice(words, 1, n).alias("word"),
                     F.slice(scores, 1, n).alias("score"))
    return F.transform(z, lambda t: F.struct(t["term_id"].cast("int").alias("term_id"), t["word"].alias("word"),
                                             t["score"].alias("score")))
