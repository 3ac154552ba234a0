"""Near-duplicate groups from bottom-k sketches, with exact confirmation.

One hash function orders all shingles. A text's sketch keeps its lowest hashes.
Texts with a high Jaccard similarity agree on whole runs of neighbouring retained
hashes, so inverted lists by run bring them together. Within a list nobody is
compared with everybody: members first meet one pivot per round, and confirmed
links merge groups. Only pairs that still lie in different groups are compared at
the end, behind a bound from parity sketches that never drops a true link. Texts of
long lists are then brought together by their rarest shingles instead, as a large
family that shares much may have no links at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..operators.components import connected
from ..session import stored
from .tables import bind, shingle_hashes, words

RETAINED = 96  # hashes in a sketch
PIVOT_ROUNDS = 3
PARITY_WORDS = 8  # of 64 bits each
LOWEST_RUNS = 12  # of a text's lists or rarest hashes, to tell where a pair has met before
LONG_LIST = 200  # texts; in longer lists not all pairs are made


def _runs(sketch: Column, whole: Column, length: int) -> Column:
    """Hashes of all runs of retained values; around the end too if the sketch is the whole set.

    With similarity t, a set differs from another in at most (1 - t) / t of the
    shared values. On the circle of all values these differences leave a shared run
    of t / (1 - t) or more. In a longer set the chance that none of the sketch's
    runs is shared is below t to the power of ``RETAINED``.
    """
    def hashed(values: Column) -> Column:
        count = F.greatest(F.size(values) - (length - 1), F.lit(1))
        runs = F.transform(values, lambda first, at: F.xxhash64(first, *(F.get(values, at + k) for k in range(1, length))))
        return F.array_distinct(F.slice(runs, 1, count))

    return F.when(whole, bind(F.concat(sketch, F.slice(sketch, 1, length - 1)), hashed)).otherwise(hashed(sketch))


def _parity(values: Column) -> list[Column]:
    """Bits that flip once for each hash: two sets differ in at least as many values as bits."""
    def word(k: int) -> Column:
        mine = F.filter(values, lambda h: F.shiftright(h, 6).bitwiseAND(PARITY_WORDS - 1) == k)
        return F.aggregate(mine, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), h.bitwiseAND(63).cast("int"))))

    return [word(k).alias(f"p{k}") for k in range(PARITY_WORDS)]


def _possible(a: Callable[[str], Column], b: Callable[[str], Column], percent: int) -> Column:
    """False only for sets that can't be linked, by their sizes and parity bits."""
    differing = sum((F.bit_count(a(f"p{k}").bitwiseXOR(b(f"p{k}"))) for k in range(PARITY_WORDS)), F.lit(0))
    fitting = 100 * F.least(a("n"), b("n")) >= percent * F.greatest(a("n"), b("n"))
    return fitting & ((100 + percent) * differing <= (100 - percent) * (a("n") + b("n")))


def pairs_by_rarest(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``-``b`` of sets in different groups, among them all with a similarity of ``percent`` / 100 or more.

    ``sets`` has ``id``, ``component_id``, parity bits and ``h``, the set's ``n`` hashes. All sets are put in one
    order, rare hashes first. What a pair shares lies between its first common hash
    and the end, so a link's first common hash has enough others behind it in both
    sets. Only those hashes bring sets together, and they are the rarest.
    """
    shared = sets.select("id", "component_id", "n", F.explode("h").alias("h")) \
        .withColumn("texts", F.count("*").over(Window.partitionBy("h"))).where("texts > 1")
    backwards = Window.partitionBy("id").orderBy(F.desc("texts"), F.desc("h"))
    places = shared.withColumn("rest", F.row_number().over(backwards)).where(100 * F.col("rest") >= percent * F.col("n"))
    places = stored(places, "rarest")
    first = places.groupBy("id").agg(F.slice(F.array_sort(F.collect_list(F.struct("texts", "h"))), 1, LOWEST_RUNS)["h"].alias("first"))
    places = places.join(sets.drop("component_id", "n", "h").join(first, "id"), "id")
    smaller = places.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("n")).alias("s")
    larger = places.alias("l")
    in_order = F.struct("s.n", "s.id") < F.struct("l.n", "l.id")
    enough = (100 + percent) * F.least("s.rest", "l.rest") >= percent * (F.col("s.n") + F.col("l.n"))
    apart = F.col("s.component_id") != F.col("l.component_id")
    possible = _possible(lambda c: F.col(f"s.{c}"), lambda c: F.col(f"l.{c}"), percent)
    meeting = F.get(F.array_intersect("s.first", "l.first"), 0)  # the pair comes from that hash
    pairs = smaller.join(larger, (F.col("s.h") == F.col("l.h")) & apart & in_order & enough & possible & F.coalesce(meeting == F.col("s.h"), F.lit(True)))
    return pairs.select(F.least("s.id", "l.id").alias("a"), F.greatest("s.id", "l.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per text: key, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if their sets of shingles have a Jaccard similarity of at
    least ``percent`` / 100; A-Z count as lower case. ``component_id`` is the smallest key
    reachable over links, and the text with that key is kept. A text with fewer words
    than a shingle is one shingle; a null text or one without words has none and
    stays alone. Keys are whole numbers without repeats.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("text"))
    hashes = docs.select("id", bind(words(F.col("text")), lambda w: F.array_sort(F.array_distinct(shingle_hashes(w, shingle_words)))).alias("h"))
    sketches = stored(hashes.select("id", F.size("h").alias("n"), F.xxhash64("h").alias("h1"), F.xxhash64(F.lit(1), "h").alias("h2"),
                                    F.slice("h", 1, RETAINED).alias("sketch")), "sketches")

    sets = sketches.where("n > 0").groupBy("n", "h1", "h2").agg(F.min("id").alias("first"))
    sets = stored(sets, "equal-sets")
    run_length = max(1, percent // (100 - percent)) if percent < 100 else RETAINED
    runs = sketches.join(sets.select(F.col("first").alias("id")), "id", "left_semi") \
        .select("id", F.explode_outer(_runs(F.col("sketch"), F.col("n") <= RETAINED, run_length)).alias("run")).repartition("run")
    shared = runs.groupBy("run").agg(F.min("id").alias("_least"), F.max("id").alias("_most")).where("_least < _most")
    lists = stored(runs.join(shared.select("run"), "run"), "lists")
    listed = docs.join(lists.select("id").distinct(), "id", "left_semi")
    listed = listed.select("id", bind(words(F.col("text")), lambda w: F.array_distinct(shingle_hashes(w, shingle_words))).alias("h"))
    full = stored(listed.select("id", F.size("h").alias("n"), "h", *_parity(F.col("h"))), "listed-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left, right = (full.select(F.col("id").alias(c), F.col("h").alias(f"h{c}")) for c in "ab")
        both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("ha", "hb")))
        return both.where(100 * F.col("common") >= percent * (F.size("ha") + F.size("hb") - F.col("common"))).select("a", "b")

    groups = full.select("id", F.col("id").alias("component_id"))
    links = None
    for number in range(PIVOT_ROUNDS + 1):
        grouped = lists.join(groups, "id")
        open_lists = grouped.groupBy("run").agg(F.min("component_id").alias("_least"), F.max("component_id").alias("_most"), F.count("*").alias("texts"),
                                                F.min_by("id", F.xxhash64("id", F.lit(number))).alias("pivot")).where("_least < _most")
        if number < PIVOT_ROUNDS:
            pivots = groups.select(F.col("id").alias("pivot"), F.col("component_id").alias("pivot_group"))
            met = grouped.join(open_lists.select("run", "pivot"), "run").where("id <> pivot").join(pivots, "pivot")
            pairs = met.where("component_id <> pivot_group").groupBy(F.col("id").alias("a")).agg(F.mode("pivot").alias("b"))
        else:
            remaining = stored(grouped.join(open_lists.select("run", "texts"), "run"), "open-lists")
            rest, crowded = remaining.where(F.col("texts") <= LONG_LIST).drop("texts"), remaining.where(F.col("texts") > LONG_LIST)
            lowest = rest.groupBy("id").agg(F.slice(F.array_sort(F.collect_set("run")), 1, LOWEST_RUNS).alias("lowest"))
            rest = rest.join(full.drop("h").join(lowest, "id"), "id")
            columns = ("id", "component_id", "n", "lowest", *(f"p{k}" for k in range(PARITY_WORDS)))
            left, right = (rest.select("run", *(F.col(c).alias(f"{c}_{side}") for c in columns))
                           for side in "ab")
            possible = _possible(lambda c: F.col(f"{c}_a"), lambda c: F.col(f"{c}_b"), percent)
            apart = (F.col("id_a") < F.col("id_b")) & (F.col("component_id_a") != F.col("component_id_b"))
            met_before = F.array_min(F.array_intersect("lowest_a", "lowest_b")) < left["run"]  # the pair comes from that list
            pairs = left.join(right, (left["run"] == right["run"]) & apart & possible & ~F.coalesce(met_before, F.lit(False)))
            pairs = pairs.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
            if not crowded.isEmpty():
                family = full.join(crowded.select("id", "component_id").distinct(), "id")
                pairs = pairs.union(pairs_by_rarest(family, percent)).distinct()
        found = stored(confirmed(pairs), "confirmed")
        if found.isEmpty():
            continue
        merged = connected(found if links is None else links.union(found))
        links = merged.select(F.col("id").alias("a"), F.col("component_id").alias("b"))  # joins the same texts with fewer links
        groups = stored(full.select("id").join(merged, "id", "left").select("id", F.coalesce("component_id", "id").alias("component_id")), "groups")

    members = sketches.select("id", "n", "h1", "h2").join(sets, ["n", "h1", "h2"], "left")
    members = members.join(groups.withColumnRenamed("id", "first"), "first", "left")
    component = F.coalesce("component_id", "first", "id")
    return members.select(F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
