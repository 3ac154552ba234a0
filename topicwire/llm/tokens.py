"""Encoding and decoding of text columns with byte-level vocabularies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from .merges import SPLIT_PATTERN, Encoder, Vocabulary, slices

_encoders: dict[str, Encoder] = {}


def _encoder(name: str, vocabulary: Broadcast) -> Encoder:
    """The encoder of this worker process; the pieces it knows serve all later tasks with the same vocabulary."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(vocabulary.value)
    return _encoders[name]


def with_token_ids(df: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Adds the token ids of every whole text as ``array<int>``; null and empty texts have none.

    With ``decoded``, a column of that name gets the bytes that the ids stand for, to check them in
    the same pass. Columns already named as a result are replaced. Texts pass in slices of a
    bounded size, so memory follows the longest text and not the table.
    """
    name, shared = vocabulary.digest(), df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, names = _encoder(name, shared), shared.value.names() if decoded else None
        for batch in batches:
            parts, read = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.binary())]
            for texts in slices(batch):
                found, ends = encoder.encode(texts)
                parts.append(pa.ListArray.from_arrays(ends.astype(np.int32), found.astype(np.int32)))
                read.append(_decoded(parts[-1], names) if decoded else pa.nulls(len(texts), pa.binary()))
            yield pa.StructArray.from_arrays([pa.concat_arrays(parts), pa.concat_arrays(read)], ["ids", "decoded"])

    coded = df.withColumn("_coded", encode(text)).withColumn(ids, F.col("_coded.ids"))
    return (coded.withColumn(decoded, F.col("_coded.decoded")) if decoded else coded).drop("_coded")


def _decoded(rows: pa.ListArray, names: pa.Array) -> pa.Array:
    """The bytes that each row's ids stand for.

    Once taken for all ids, the bytes lie one after the other, so a row only needs to know where its own end.
    """
    read = names.take(rows.flatten())
    if read.null_count:
        raise ValueError("ids that the vocabulary doesn't have")
    _, starts, held = read.buffers()
    counts = pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False)
    limits = np.frombuffer(starts, np.int32)[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)] if len(read) else np.zeros(len(rows) + 1, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(limits.tobytes()), held or pa.py_buffer(b"")])


def with_decoded(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds the bytes that each row's token ids stand for; null ids give no bytes."""
    shared = df.sparkSession.sparkContext.broadcast(vocabulary.names())

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = shared.value
        for batch in batches:
            yield _decoded(batch, names)

    return df.withColumn(decoded, decode(ids))


def token_pieces(df: DataFrame, vocabulary: Vocabulary, end_id: int, length: int, text: str = "text") -> Column:
    """Every text's ids and one ``end_id``, cut into pieces of at most ``length`` ids, as ``array<binary>``.

    Ids are little-endian unsigned 32-bit numbers. Only texts with more ids are
    cut; then the first piece takes the rest and all others are full. Encoding
    uses the tiktoken library, with the special strings of the vocabulary.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<binary>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens, special = shared.value
        encoding = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, special_tokens=special,
                                     mergeable_ranks={token: rank for rank, token in enumerate(tokens)})
        for batch in batches:
            rows = []
            for one in batch:
                ids = np.append(encoding.encode_to_numpy(one.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                first = (len(ids) - 1) % length + 1
                rows.append([ids[:first].tobytes(), *(ids[k:k + length].tobytes() for k in range(first, len(ids), length))])
            yield pa.array(rows, pa.list_(pa.binary()))

    return cut(text)
