"""Fingerprints and their groups against plain versions. All texts are made up for the test."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from topicwire.llm import fingerprint_trees
from topicwire.operators.components import connected
from topicwire.llm.fingerprint_trees import Forest, fingerprint_groups, merged, near_links


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=2):
    """The smallest key reachable for each key of ``prints``."""
    keys = sorted(prints)
    links = [(a, b) for a in range(len(keys)) for b in range(a) if (prints[keys[a]] ^ prints[keys[b]]).bit_count() <= radius]
    a, b = np.array(links, int).reshape(-1, 2).T
    return {keys[k]: keys[least] for k, least in enumerate(merged(len(keys), a, b).tolist())}


def test_texts_are_grouped_as_by_comparing_all(spark):
    random.seed(6)
    base = [f"w{k}" for k in range(400)]
    near = []
    for _ in range(60):
        copy = list(base)
        for _ in range(random.randint(0, 6)):
            copy[random.randrange(400)] = f"X{random.randrange(99)}"
        near.append(" ".join(copy))
    texts = [None, "", " \n\t ", "one", "One two", "one  two", "one two three É", "😀 \x1c\x1d a b", "word " * 30000] + near + near[:5]
    texts += [" ".join(random.choices(base, k=random.randint(1, 50))) for _ in range(100)]
    docs = spark.createDataFrame([(3 * k - 20, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, fingerprint string, id int")
    found = fingerprint_groups(docs, shingle_words=3).collect()
    prints = {3 * k - 20: plain_fingerprint(t) for k, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_groups(prints)
    assert fingerprint_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tree_nodes, radius", [(50_000, 2), (30, 2), (30, 0), (50_000, 5)])
def test_links_join_all_near_fingerprints(spark, monkeypatch, tree_nodes, radius):
    monkeypatch.setattr(fingerprint_trees, "TREE_NODES", tree_nodes)
    random.seed(7)
    family = {sum(1 << random.randrange(64) for _ in range(random.randint(0, 3))) % (1 << 64) for _ in range(500)}
    prints = dict(enumerate(family | {random.getrandbits(64) for _ in range(200)}))
    rows = [(k, v - (1 << 64) if v >> 63 else v) for k, v in prints.items()]
    links = near_links(spark.createDataFrame(rows, "id long, fingerprint long"), radius)
    groups = dict(map(tuple, connected(links).select("id", "component_id").collect()))
    assert {k: groups.get(k, k) for k in prints} == plain_groups(prints, radius)


def test_trees_find_all_within_the_radius_of_their_own_tree(monkeypatch):
    monkeypatch.setattr(fingerprint_trees, "FRONTIER", 500)
    values = np.unique(np.random.default_rng(8).integers(0, 1 << 12, 900).astype(np.uint64))
    trees = np.arange(len(values)) % 3
    query, node = Forest(values, trees).near(values, trees, 2)
    found = sorted(zip(query.tolist(), node.tolist()))
    assert found == [(a, b) for a in range(len(values)) for b in range(len(values))
                     if trees[a] == trees[b] and (int(values[a]) ^ int(values[b])).bit_count() <= 2]


def test_a_hub_and_a_chain_are_connected(spark):
    hub = spark.range(1, 3000).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
    chain = spark.range(5000, 5600).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    rows = dict(map(tuple, connected(hub.union(chain)).select("id", "component_id").collect()))
    assert rows == {k: 0 for k in range(1, 3000)} | {k: 5000 for k in range(5001, 5601)}
