"""SimHash fingerprints of texts, and block tables that find all close ones, in SQL expressions only."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from .tables import bind, shingle_hashes, words

BITS = 64
TERM_WORDS = 2
_LANES = (1 << 32) + 1  # bits i and i + 32 of a hash are counted in the halves of one number


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the 64-bit ``fingerprint`` of each text.

    Terms are pairs of neighbouring words. Each occurrence of a term votes on every
    bit with its hash, so a term weighs as much as it is frequent; a bit is set if
    more than half of the votes are for it. Every row gives one row, also if keys
    repeat; a null or empty text has fingerprint 0.
    """
    hashes = bind(words(F.col(text)), lambda w: shingle_hashes(w, TERM_WORDS))
    terms = texts.select(F.monotonically_increasing_id().alias("_row"), *keys, hashes.alias("_terms"))
    terms = terms.select("_row", *keys, F.explode_outer("_terms").alias("_term"))
    half = BITS // 2
    votes = terms.groupBy("_row", *keys).agg(F.count("_term").alias("_terms"), *(
        F.coalesce(F.sum(F.shiftrightunsigned("_term", k).bitwiseAND(_LANES)), F.lit(0)).alias(f"_v{k}") for k in range(half)))

    def bit(k: int) -> Column:
        ones = F.col(f"_v{k}").bitwiseAND((1 << 32) - 1) if k < half else F.shiftrightunsigned(f"_v{k - half}", half)
        value = 1 << k if k < BITS - 1 else -(1 << k)
        return F.when(2 * ones > F.col("_terms"), F.lit(value)).otherwise(F.lit(0)).cast("long")

    whole = bit(0)
    for k in range(1, BITS):
        whole = whole.bitwiseOR(bit(k))
    return votes.select(*keys, whole.alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / BITS


def _block_keys(radius: int) -> Column:
    """One key per block table: its number and the bits that it compares exactly.

    The bits lie in twice as many blocks as the radius. Fingerprints within the
    radius differ in at most ``radius`` blocks, so some table has all the others equal.
    """
    blocks = max(2 * radius, 1)
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = []
    for same in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in same)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return F.array(*(F.struct(F.lit(n).alias("n"), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")).alias("bits"))
                     for n, mask in enumerate(masks)))


def within_radius(searched: DataFrame, table: DataFrame, radius: int = 3) -> DataFrame:
    """For each different ``fingerprint`` of ``searched``: ``n_near``, the rows of ``table`` within ``radius`` bits.

    Equal fingerprints are counted before the search, so a group of copies is one
    entry of each block table.
    """
    searched = searched.select("fingerprint").distinct().select(F.col("fingerprint").alias("_from"), F.explode(_block_keys(radius)).alias("_key"))
    counted = table.groupBy("fingerprint").agg(F.count("*").alias("_copies"))
    counted = counted.select(F.col("fingerprint").alias("_to"), "_copies", F.explode(_block_keys(radius)).alias("_key"))
    near = counted.join(searched, (counted["_key"] == searched["_key"]) & (F.bit_count(F.col("_from").bitwiseXOR(F.col("_to"))) <= radius))
    return near.select("_from", "_to", "_copies").distinct().groupBy(F.col("_from").alias("fingerprint")).agg(F.sum("_copies").alias("n_near"))
