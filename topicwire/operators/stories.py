"""Groups articles that tell one story: those that share at least 60 % of their distinct words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import stored
from .components import connected

#: Words found in at most so many sets are put together, as a list for each would cost more than it saves.
PAIRED_WORDS = 1_000
#: Sets in a list of such words.
PAIRED_SETS = 5_000
#: Longer lists are dealt into parts, and each two parts meet in a task.
PART_SETS = 50_000
#: Pairs of sets that a task compares at a time.
CELLS = 65_536


def _lists(sets: DataFrame) -> DataFrame:
    """``list``, ``id``, ``n``, ``most`` and ``words``: lists of which two sets that share 60 % of their words have one in common.

    With words ordered by rarity, take the first word that both sets have. None of the words before it is
    shared, so the place of that word in a set of ``n`` words limits the other set to ``most`` words. A set is only listed
    under words that leave room for another one, each time with its ``words`` from that one on: the others can't be shared.
    """
    found = sets.select(F.explode("_words").alias("word")).groupBy("word").agg(F.count("*").alias("found"))
    found = stored(found.orderBy("found", "word").withColumn("number", F.monotonically_increasing_id()), "words")
    rare = found.where(F.col("found") <= PAIRED_WORDS).agg(F.coalesce(F.sum("found"), F.lit(0))).first()[0]
    ordered = sets.select("id", F.explode("_words").alias("word")).join(found, "word").groupBy("id") \
        .agg(F.array_sort(F.collect_list(F.struct("number", "found"))).alias("_order"))
    n = F.size("_order")
    listed = ordered.select("id", n.alias("n"), F.col("_order.number").alias("words"), F.posexplode(F.slice("_order", 1, n - F.ceil(n * 3 / 5).cast("int") + 1)).alias("place", "word")) \
        .withColumn("most", F.floor((5 * F.col("n") - 8 * F.col("place")) / 3).cast("int")).where((5 * F.col("most") >= 3 * F.col("n")) & (F.col("word.found") > 1))
    number = F.when(F.col("word.found") > PAIRED_WORDS, F.col("word.number")).otherwise(-1 - F.pmod(F.xxhash64("word.number"), F.lit(1 + rare // PAIRED_SETS)))
    parts = F.when(F.col("word.found") > PAIRED_WORDS, F.ceil(F.col("word.found") / PART_SETS)).otherwise(1).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (other != F.col("own")) | (F.col("parts") == 1))
    listed = listed.withColumn("parts", parts).withColumn("own", own).withColumn("other", F.explode(others))
    return listed.select(F.struct(number.alias("word"), F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).alias("list"),
                         "id", "n", "most", F.slice("words", F.col("place") + 1, F.col("n")).alias("words"))


def _links(sets: pa.Table) -> pa.Table:
    """Pairs ``a``, ``b`` that join all sets of a list that are linked, directly or through others of the list.

    ``n`` counts all words of a set, also those left out of ``words``. Each word stands for a bit, and a set's bits
    tell whether it has an odd number of their words. Of the ``words`` of two linked sets together, no more are in one
    of them only than a quarter of the sum of their ``room``, so no more bits than that differ.
    """
    sets = sets.sort_by([("n", "ascending"), ("most", "descending")])
    ids, n, most = (sets[c].to_numpy() for c in ("id", "n", "most"))
    held = sets["words"].combine_chunks().value_lengths().to_numpy().astype("int64")
    end, room = np.cumsum(held), 4 * held - 3 * n
    start = end - held
    words = np.unique(sets["words"].combine_chunks().flatten().to_numpy(), return_inverse=True)[1]
    bit = np.left_shift(np.uint64(1), (words % 64).astype("uint64"))
    bits = np.stack([np.bitwise_xor.reduceat(np.where(words // 64 % 4 == k, bit, np.uint64(0)), start) for k in range(4)])
    short, group, links = np.bitwise_xor.reduce(bits), np.unique(ids, return_inverse=True)[1], []
    for size in np.unique(n):
        near = np.flatnonzero((n >= size) & (most >= size))  # those of this size come first
        sizes, brief = n[near], short[near]
        first, own = 0, np.searchsorted(sizes, size, "right")
        while first < own:
            until = np.searchsorted(sizes, most[near[first]], "right")
            last = min(own, first + max(1, CELLS // (until - first)))
            differ = np.clip((room[near[first]] + room[near[first:until]]) // 4, -1, 64).astype("int8")  # the first has the most room
            alike = np.bitwise_count(brief[first:last, None] ^ brief[first:until]).view("int8") <= differ
            a, b = (near[first + at] for at in np.divmod(np.flatnonzero(alike), until - first))
            apart = (group[a] != group[b]) & (4 * np.bitwise_count(bits[:, a] ^ bits[:, b]).sum(axis=0, dtype="int64") <= room[a] + room[b])
            for x, y in zip(a[apart], b[apart]):
                if group[x] != group[y]:
                    shared = len(np.intersect1d(words[start[x]:end[x]], words[start[y]:end[y]], assume_unique=True))
                    if 8 * shared >= 3 * (n[x] + n[y]):
                        links.append((ids[x], ids[y]))
                        group[group == group[y]] = group[x]
            first = last
    a, b = np.array(links, dtype="int64").reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def story_groups(docs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Adds ``story``, a number that all documents of a story share; null for a document without tokens.

    Two documents are linked if they share at least 60 % of their distinct words; a story is all that links
    join. Equal word sets are compared once. Sets meet in lists of their rarer words. A list's task compares
    them in memory and passes on no more links than join them, so what is stored grows with the documents and
    not with their pairs. Documents find their set by its SHA-256 digest, so that their words needn't be moved for it.
    """
    docs = docs.withColumn("_words", F.array_sort(F.array_distinct(tokens)))
    sets = docs.where(F.size("_words") > 0).select("_words").distinct()
    sets = stored(sets.withColumn("id", F.monotonically_increasing_id()), "word-sets")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = _lists(sets).repartition(tasks, "list").groupBy("list").applyInArrow(_links, "a long, b long")
    digest = F.unhex(F.sha2(F.to_json("_words"), 256)).alias("_digest")
    stories = sets.select(digest, "id").join(connected(stored(links, "story-links")), "id", "left").select("_digest", F.coalesce("component_id", "id").alias("story"))
    return docs.withColumn("_digest", digest).drop("_words").join(stories, "_digest", "left").drop("_digest")
