"""Best-fit packing of token pieces into sequences, first within groups, then up a tree of groups.

Each group packs its items best-fit, the longest first, and emits the bins that
are nearly full. Its other bins go up the tree as items: several groups meet in
one, which packs them again. A group passes on a bounded number of bins, the
emptiest first, and emits the rest as they are, so no task grows with the input
and no item is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ..session import stored
from .merges import Vocabulary
from .tokens import token_pieces

GROUP_ITEMS = 8_000  # items of one group at the first level
GROUPS_MERGED = 8  # groups that meet in one at each further level
NEARLY_FULL = 0.998


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that still holds it."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    spaces, bins = 0, 0  # bit s of spaces: there is a bin with s free
    placed, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fitting := spaces >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            into = open_bins[space].pop()
            if not open_bins[space]:
                spaces &= ~(1 << space)
        else:
            space, into, bins = capacity, bins, bins + 1
        placed[item], offset[item] = into, capacity - space
        open_bins[space - length].append(into)
        spaces |= 1 << (space - length)
    return placed, offset


def _packer(capacity: int, length: str, level: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The function that packs one group; on the last level it emits all bins."""
    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["sequence_id", "offset"], kind="stable")
        old, sizes = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)[1], rows[length].to_numpy()
        placed, shift = best_fit(np.bincount(old, sizes).astype(np.int64), capacity)
        bins = placed[old]
        filled = np.bincount(bins, sizes)
        done = np.ones(len(filled), bool)
        if not last:
            emptiest = np.argsort(filled, kind="stable")[:GROUP_ITEMS // GROUPS_MERGED]
            done[emptiest] = filled[emptiest] >= NEARLY_FULL * capacity
        group = int(rows["_group"].iloc[0])
        return rows.assign(sequence_id=(level << 56) + (group << 24) + bins, offset=rows["offset"].to_numpy() + shift[old],
                           _group=group // GROUPS_MERGED, _done=done[bins])

    return pack_group


def pack(items: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every row of ``items``, whose lengths are 1 to ``capacity``.

    Rows of one sequence follow each other without gaps from offset 0. All
    columns are kept, also for equal rows; columns named like the two new ones
    are replaced. An empty table gives an empty result.
    """
    items = stored(items.drop("sequence_id", "offset"), "pack-items")
    groups, level, emitted = max(1, -(-items.count() // GROUP_ITEMS)), 0, []
    row_id = F.monotonically_increasing_id()
    waiting = items.select("*", row_id.alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                           (row_id % groups).cast("long").alias("_group"), F.lit(False).alias("_done"))
    while True:
        packed = waiting.groupBy("_group").applyInPandas(_packer(capacity, length, level, groups == 1), waiting.schema)
        packed = stored(packed, "pack-level")
        emitted.append(packed.where("_done"))
        if groups == 1:
            return reduce(DataFrame.unionAll, emitted).drop("_group", "_done")
        waiting, groups, level = packed.where("not _done"), -(-groups // GROUPS_MERGED), level + 1


def document_pieces(docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token pieces of every text: key, piece, start, length and ``tokens``, the ids as bytes.

    A null text counts as empty and gives one piece that holds only ``end_id``.
    """
    pieces = docs.select(F.col(key), token_pieces(docs, vocabulary, end_id, capacity, text).alias("_pieces"))
    first = F.octet_length(F.col("_pieces")[0]) / 4
    pieces = pieces.select(key, first.cast("long").alias("_first"), F.posexplode_outer("_pieces").alias("piece", "tokens"))
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("_first") + (F.col("piece") - 1) * capacity)
    return pieces.select(key, "piece", start.cast("long").alias("start"),
                         (F.octet_length("tokens") / 4).cast("long").alias("length"), "tokens")


def packed_documents(docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = document_pieces(docs, vocabulary, end_id, capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")), capacity)
