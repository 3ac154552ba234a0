"""Token sequences written in training order as binary shards with a fixed record length.

Every sequence has a number, and a keyed permutation of all numbers gives it a
slot in the training order. Each shard holds a fixed range of slots in order, so
any position of a run can be found by arithmetic and read on from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import stored, work_path
from .merges import SPLIT_PATTERN, Vocabulary

FEISTEL_ROUNDS = 4
SLOT_RANGES = 4  # written one after the other


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A permutation of 0 to ``count`` - 1, applied to ``numbers``; each key gives another one.

    A Feistel network permutes the next power of four. A result beyond ``count`` is
    permuted again until it lies within, which keeps the whole a permutation.
    """
    half = np.uint64(max(1, -(-max(count - 1, 1).bit_length() // 2)))
    low = np.uint64((1 << int(half)) - 1)

    def network(values: np.ndarray) -> np.ndarray:
        left, right = values >> half, values & low
        for step in range(FEISTEL_ROUNDS):
            mixed = right + np.uint64((key * 0x9E3779B97F4A7C15 + step * 0xD1B54A32D192ED03) % (1 << 64))
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(31))) & low)
        return left << half | right

    values = network(numbers.astype(np.uint64))
    while (beyond := values >= count).any():
        values[beyond] = network(values[beyond])
    return values.astype(np.int64)


def token_sequences(docs: DataFrame, vocabulary: Vocabulary, end_id: int, length: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts of each partition one after the other, an ``end_id`` after each, cut into sequences of ``length`` ids.

    Columns: ``part`` and ``number`` (its place in the part), ``doc_ids`` (the keys of
    all texts in it), ``n_tokens`` and ``tokens`` (little-endian ids of 2 bytes, or 4 for
    large vocabularies). The last sequence of a part is filled up with ``end_id``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = id_type(vocabulary)
    schema = "part int, number long, doc_ids array<long>, n_tokens int, tokens binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, special = shared.value
        encoding = tiktoken.Encoding("sequences", pat_str=SPLIT_PATTERN, special_tokens=special,
                                     mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
        part, number, waiting, owners = TaskContext.get().partitionId(), 0, np.empty(0, kind), []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            types = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                              ["part", "number", "doc_ids", "n_tokens", "tokens"])

        for batch in batches:
            found = []
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encoding.encode_to_numpy(body or "", allowed_special="all"), end_id).astype(kind)
                waiting = np.concatenate([waiting, ids])
                owners.append(doc)
                full = len(waiting) // length
                for k in range(full):
                    found.append((part, number, owners, length, waiting[k * length:(k + 1) * length].tobytes()))
                    number, owners = number + 1, [doc]
                if full:
                    waiting = waiting[full * length:]
                    owners = [doc] if len(waiting) else []
            if found:
                yield rows(found)
        if len(waiting):
            filled = np.concatenate([waiting, np.full(length - len(waiting), end_id, kind)])
            yield rows([(part, number, owners, len(waiting), filled.tobytes())])

    return docs.select(key, text).mapInArrow(cut, schema)


class Shards(NamedTuple):
    """Where the shards lie, and one row per sequence: slot, shard, record, doc_ids and n_tokens."""

    path: str
    sequences: DataFrame


def id_type(vocabulary: Vocabulary) -> np.dtype:
    """The smallest type that holds every id: 2 or 4 bytes, little-endian."""
    return np.dtype("<u2" if len(vocabulary.tokens) + len(vocabulary.special) <= 1 << 16 else "<u4")


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Removes each query's shuffle files as soon as it is done."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_shards(sequences: DataFrame, key: int, id_bytes: int, per_shard: int = 8192) -> Shards:
    """Writes every sequence at the slot that the permutation under ``key`` gives it.

    Shard ``s`` is the folder ``shard=s`` with one file of the slots from ``s * per_shard`` on.
    A record is the sequence's ids and one zero id, so record ``r`` starts at ``r``
    times the record length. Spark's own writer commits the files, on any storage it
    knows. A task that is repeated writes the same bytes. Shards are written in a few
    ranges, so that only a part of all sequences is in shuffle files at a time. No
    sequences, no shards.
    """
    spark = sequences.sparkSession
    sequences = stored(sequences, "sequences", compression="zstd")
    parts = sequences.groupBy("part").agg(F.count("*").alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = stored(parts.select("part", "_rows", before.alias("_before")), "sequence-parts")
    count = parts.agg(F.sum("_rows")).first()[0] or 0

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), count, key))

    placed = sequences.join(F.broadcast(parts), "part").withColumn("slot", slot(F.col("_before") + F.col("number")))
    placed = placed.withColumns({"shard": (F.col("slot") / per_shard).cast("int"), "record": (F.col("slot") % per_shard).cast("int")})
    path, all_shards = work_path(spark, "shards"), max(1, -(-count // per_shard))
    edges = [all_shards * k // SLOT_RANGES for k in range(SLOT_RANGES + 1)]
    with _shuffles_freed(spark):
        for first, last in zip(edges, edges[1:]):
            if first < last:
                records = placed.where(F.col("shard").between(first, last - 1)).select("shard", "record", F.col("tokens").cast("string").alias("value"))
                records = records.repartitionById(last - first, F.col("shard") - first).sortWithinPartitions("shard", "record")
                records.select("shard", "value").write.mode("append").partitionBy("shard").option("lineSep", "\0" * id_bytes).text(path)
    return Shards(path, placed.select("slot", "shard", "record", "doc_ids", "n_tokens"))


def read_slots(spark: SparkSession, path: str, length: int, id_bytes: int, first: int = 0, per_shard: int = 8192) -> DataFrame:
    """``slot`` and ``tokens`` (the ids as bytes) of all records from slot ``first`` on, as a run that goes on there needs them.

    Shards before that slot aren't read. Each shard is read as one file.
    """
    shards = spark.read.format("binaryFile").load(path).where(F.col("shard") >= first // per_shard)
    size = length * id_bytes
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(size + id_bytes).cast("long"))
    records = shards.select("shard", F.posexplode(F.transform(starts, lambda at: F.substring("content", at.cast("int") + 1, F.lit(size)))).alias("record", "tokens"))
    return records.select((F.col("shard").cast("long") * per_shard + F.col("record")).alias("slot"), "tokens").where(F.col("slot") >= first)
