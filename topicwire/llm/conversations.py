"""Repairs the structure of conversations with the cheapest edits, by depth-first branch and bound.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Turns are kept, given another role, deleted or inserted, and each edit
has a cost. Conversations may be of any length: turns are put in one order over the
cluster, long conversations are repaired in parts for each role that may come before and
after a part, and the cheapest chain of parts is chosen from their costs alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..session import stored

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3  # of a turn that stays although its text breaks off

#: What a repaired conversation ends with so far: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = 4  # as an end: nothing or an assistant turn, also after insertions
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
MISSING = ["u", "u", "a", "u"]  # the role that an inserted or changed turn gets
ROLES = {"u": "user", "a": "assistant"}

PART_TURNS = 512  # of a long conversation repaired at a time
GROUP_BITS = 13  # so many turns, as a power of two, lie in one group
ORDER_CHARS = 64  # of texts that decide on the order of turns with equal numbers


def _least_costs(turns: str, end: int) -> list[list[float]]:
    """For each place and last role written, what the turns from there on cost at least, whatever their edits' initials."""
    final = [0 if last == end or end == COMPLETE and last in (NOTHING, ASSISTANT) else inf for last in range(4)]
    costs = [_with_insertions(final) if end == COMPLETE else final]
    for turn in reversed(turns):
        behind, stays = costs[-1], TRUNCATED_COST * turn.isupper()
        here = [COST[DELETE] + cost for cost in behind]
        if turn != "x":
            for last, follows in enumerate(FOLLOWS):
                here[last] = min(here[last], stays + COST[REROLE] + behind[follows[MISSING[last]]], stays + behind[follows[turn.lower()]] if turn.lower() in follows else inf)
        costs.append(_with_insertions(here))
    return costs[::-1]


def _with_insertions(costs: list[float]) -> list[float]:
    """At most two insertions help: a third one would lead back to a role written before."""
    for _ in range(2):
        costs = [min(cost, COST[INSERT] + costs[FOLLOWS[last][MISSING[last]]]) for last, cost in enumerate(costs)]
    return costs


@lru_cache(maxsize=200_000)
def cheapest_edits(turns: str, start: int = NOTHING, end: int = COMPLETE) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits, the least in ASCII order of equally cheap ones.

    ``turns`` has one letter for each turn: its role's initial, upper case if its text is
    truncated, or ``x`` for a turn that has to go. None if no edits lead from ``start`` to ``end``.

    Nodes are a place and the last role written. A stack holds the open ones, the most promising on top. A
    node is dropped if a better way to it is known, or if its cost and the least cost of
    all turns behind it can't beat the best solution so far.
    """
    least = _least_costs(turns, end)
    best, known, waiting = None, {}, [(least[0][start], "", 0, 0, start)]
    while waiting:
        bound, audit, cost, at, last = waiting.pop()
        if bound == inf or best and (bound, audit) > (best[0], best[1][:len(audit)]):
            continue
        if (at, last) in known and known[at, last] <= (cost, audit):
            continue
        known[at, last] = cost, audit
        if at == len(turns) and least[at][last] == 0:
            best = min(best, (cost, audit)) if best else (cost, audit)
            continue
        inserted, edits = FOLLOWS[last][MISSING[last]], []
        if at < len(turns) or end == COMPLETE:
            edits.append((INSERT, 0, inserted, 0))
        if at < len(turns):
            edits.append((DELETE, 1, last, 0))
            if turns[at] != "x":
                stays = TRUNCATED_COST * turns[at].isupper()
                edits.append((REROLE, 1, inserted, stays))
                if turns[at].lower() in FOLLOWS[last]:
                    edits.append((KEEP, 1, FOLLOWS[last][turns[at].lower()], stays))
        nodes = [(cost + COST[edit] + more, audit + edit, at + step, after) for edit, step, after, more in edits]
        waiting += sorted(((paid + least[place][after], way, paid, place, after) for paid, way, place, after in nodes), reverse=True)
    return best


def _initial(role: Column) -> Column:
    """The role's initial, or ``o`` if it is none of the three roles."""
    initial = F.substring(role, 1, 1)
    return F.when(initial.isin("s", "u", "a"), initial).otherwise("o")


def _order(begins: Column, digest: Column) -> list[Column]:
    """By conversation and number, nulls first; turns with equal numbers by role and text."""
    return [column.asc_nulls_first() for column in (F.col("conv_id"), F.col("turn"), F.col("role"), begins, digest)]


def _whole_numbers() -> list[Column]:
    return [F.col(c).cast("long").alias(c) for c in ("conv_id", "turn")]


def _begins() -> Column:
    return F.substring("text", 1, ORDER_CHARS)


def _parts(rows: pa.Table) -> pa.Table:
    """Cuts a group of neighbouring turns into conversations and parts, and finds the edits of each part."""
    rows = rows.sort_by("at")
    at, initials, faults = rows["at"].to_numpy(), rows["initial"].to_pylist(), np.array(rows["fault"].to_pylist())
    turns = "".join("x" if fault in ("blank", "duplicate") else initial.upper() if fault == "truncated" else initial for initial, fault in zip(initials, faults))
    new = np.flatnonzero(rows["conversation"].to_numpy()[1:] != rows["conversation"].to_numpy()[:-1]) + 1
    edges, found = [0, *new.tolist(), len(at)], []
    for first, last in zip(edges, edges[1:]):
        for low in range(first, last, PART_TURNS):
            high = min(low + PART_TURNS, last)
            starts = (NOTHING,) if low == first > 0 else range(4)  # a conversation may begin in the group before
            ends = (COMPLETE,) if high == last < len(at) else range(5) if high == last else range(4)
            options = [(s, e, *edits) for s in starts for e in ends if (edits := cheapest_edits(turns[low:high], s, e))]
            ranks = {audit: k for k, audit in enumerate(sorted({o[3] for o in options}))}
            pairs = [a + b for a, b in zip(initials[low:high], initials[low + 1:high])]
            found.append({"conv_id": rows["conv_id"][low].as_py(), "part": int(at[low]), "first": initials[low], "last": initials[high - 1],
                          "illegal": sum(pair not in ("su", "ua", "au") for pair in pairs),
                          **{kind: int((faults[low:high] == kind).sum()) for kind in ("blank", "duplicate", "truncated")},
                          "whole": len(starts) == len(ends) == 1,
                          "options": [{"start": s, "end": e, "cost": cost, "rank": ranks[audit], "audit": audit} for s, e, cost, audit in options]})
    return pa.Table.from_pylist(found, _PARTS)


_PARTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("first", pa.string()), ("last", pa.string()),
                    *((c, pa.int64()) for c in ("illegal", "blank", "duplicate", "truncated")), ("whole", pa.bool_()),
                    ("options", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("rank", pa.int32()), ("audit", pa.string())])))])
_PARTS_DDL = "conv_id long, part long, first string, last string, illegal long, blank long, duplicate long, truncated long, whole boolean, " \
             "options array<struct<start: int, end: int, cost: long, rank: int, audit: string>>"


def _chain(rows: pa.Table) -> pa.Table:
    """Chooses one option for each part of a conversation, so that the whole is cheapest.

    Ways to a state rank by their edits' initials. A way never ends with an insertion, so none
    begins with another, and the rank of the first part that differs decides.
    """
    rows = rows.sort_by("part")
    ways, steps = {NOTHING: (0, 0)}, []  # by state: cost and rank
    for number, options in enumerate(rows["options"].to_pylist(), 1):
        found: dict[int, tuple] = {}
        for k, o in enumerate(options):
            if o["start"] in ways and (o["end"] == COMPLETE) == (number == len(rows)):
                cost, rank = ways[o["start"]]
                way = (cost + o["cost"], rank, o["rank"], o["start"], k)
                found[o["end"]] = min(found.get(o["end"], way), way)
        order = sorted(found, key=lambda end: found[end][1:3])
        ways = {end: (found[end][0], order.index(end)) for end in found}
        steps.append({end: way[3:] for end, way in found.items()})
    picks, end = [], COMPLETE
    for step in reversed(steps):
        end, pick = step[end]
        picks.append(pick)
    return pa.table({"part": rows["part"], "pick": pa.array(picks[::-1], pa.int32())})


def repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A turn's first
    fault counts: ``blank`` without a visible character, ``duplicate`` of an earlier turn's role and text,
    or ``truncated`` if its last visible character ends no sentence. ``gaps`` counts numbers missing
    between the lowest and highest turn, and ``illegal`` neighbours whose roles can't follow each other.
    ``cost`` and ``audit`` tell the edits (``K`` kept, ``R`` other role, ``D`` deleted, ``I`` inserted). Null texts are
    blank, null roles fit nowhere, null numbers come first, and a null conv_id is a
    conversation like any other. No turns give no rows.
    """
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ending = F.regexp_extract(F.coalesce("text", F.lit("")), r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    light = turns.select(*_whole_numbers(), "role", _begins().alias("begins"), F.xxhash64("text").alias("hash"),
                         F.xxhash64(F.lit(1), "text").alias("hash2"), ending.alias("ending"))
    by = _order(F.col("begins"), F.col("hash"))
    # Ids grow along the order: over the ranges, and within each.
    ordered = light.repartitionByRange(ranges, *by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()).drop("begins")
    ordered = stored(ordered, "ordered-turns")
    firsts = ordered.groupBy("conv_id", "role", "hash", "hash2").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = F.when(F.col("ending") == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("ending").isin(".", "!", "?"), "truncated").otherwise("")
    judged = ordered.join(firsts, "at", "left").select("at", "conv_id", F.xxhash64("conv_id", F.col("conv_id").isNull()).alias("conversation"),
                                                       _initial(F.coalesce("role", F.lit(""))).alias("initial"), fault.alias("fault"))
    parts = stored(judged.groupBy(F.shiftright("at", GROUP_BITS)).applyInArrow(_parts, _PARTS_DDL), "conversation-parts")
    picks = parts.where("not whole").withColumn("options", F.transform("options", lambda o: o.dropFields("audit"))) \
        .select("conv_id", "part", "options").groupBy("conv_id").applyInArrow(_chain, "part long, pick int")
    chosen = parts.join(picks, "part", "left").withColumn("edits", F.col("options")[F.coalesce("pick", F.lit(0))])
    seam = F.struct("part", "first", "last", "edits.audit")
    sums = [F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")]
    whole = chosen.groupBy("conv_id").agg(*sums, F.sum("edits.cost").alias("cost"), F.array_sort(F.collect_list(seam)).alias("parts"))
    seams = F.zip_with(F.slice("parts", 1, F.size("parts") - 1), F.slice("parts", 2, F.size("parts")), lambda a, b: F.concat(a["last"], b["first"]))
    numbers = ordered.where("turn is not null").groupBy("conv_id", "turn").count().groupBy("conv_id") \
        .agg((F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps"))
    return whole.join(numbers.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left") \
        .select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
                (F.col("illegal") + F.size(F.filter(seams, lambda pair: ~pair.isin("su", "ua", "au")))).alias("illegal"), "cost",
                F.array_join("parts.audit", "").alias("audit"))


def repaired_turns(turns: DataFrame, repaired: DataFrame) -> DataFrame:
    """The turns of every repaired conversation, in order: ``conv_id``, ``number`` (from 0), ``role`` and ``text``.

    ``repaired`` is what ``repairs`` gave for the same ``turns``. Each conversation passes through one task as a
    stream, in which no more than its edits are held. Inserted turns have an empty text.
    """
    edits = repaired.select("conv_id", "audit")
    both = edits.unionByName(turns.select(*_whole_numbers(), "role", "text"), allowMissingColumns=True)
    conversation, *within = _order(_begins(), F.xxhash64("text"))
    both = both.repartition("conv_id").sortWithinPartitions(conversation, F.col("audit").isNull(), *within)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, place, last, number = None, "", 0, NOTHING, 0

        def inserted() -> Iterator[tuple]:
            """The insertions that come before the next turn, or at the end."""
            nonlocal place, last, number
            while audit[place:place + 1] == INSERT:
                yield conv, number, ROLES[MISSING[last]], ""
                last, place, number = FOLLOWS[last][MISSING[last]], place + 1, number + 1

        for batch in batches:
            found = []
            for row_conv, role, text, edits in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if edits is not None:
                    found.extend(inserted())
                    conv, audit, place, last, number = row_conv, edits, 0, NOTHING, 0
                    continue
                found.extend(inserted())
                edit, place = audit[place], place + 1
                if edit != DELETE:
                    role = ROLES[MISSING[last]] if edit == REROLE else role
                    found.append((conv, number, role, text))
                    last, number = FOLLOWS[last][role[0]], number + 1
            yield _turn_rows(found)
        yield _turn_rows(list(inserted()))

    return both.mapInArrow(apply, "conv_id long, number long, role string, text string")


def _turn_rows(found: list[tuple]) -> pa.RecordBatch:
    columns = zip(*found) if found else ((),) * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                      ["conv_id", "number", "role", "text"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation written as lines of ``role:text``; ``turns`` come as ``repaired_turns`` gives them."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        for batch in batches:
            done = []
            for row_conv, number, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if number == 0:
                    if state:
                        done.append((conv, state.hexdigest()))
                    conv, state = row_conv, hashlib.sha256()
                state.update(f"{chr(10) if number else ''}{role}:{text}".encode())
            yield rows(done)
        yield rows([(conv, state.hexdigest())] if state else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        convs, digests = zip(*done) if done else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(convs, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])

    return turns.select("conv_id", "number", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")
