"""Fingerprints, trie join and components against brute force."""

from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from loopline.llm import components, simhash
from loopline.llm.components import connected_components, with_least
from loopline.session import checkpoint_dir
from tests.llm.rows import ODD, documents, prose, with_clashes


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, limit):
    lead = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= limit
    while True:
        new = np.where(near, lead[None, :], len(prints)).min(1)
        if (new == lead).all():
            return lead
        lead = new


@pytest.mark.parametrize("chunk", [20_000, 15])
def test_components_match_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(simhash, "CHUNK", chunk)
    base = prose(6, words=120)
    # Copies with one word changed, exact copies and odd texts.
    texts = ODD + [t.replace("water", f"w{i}", 1) for t in base for i in range(12)] + base
    docs = with_clashes(documents(spark, texts), "key", "simhash", "component")
    rows = simhash.near_duplicates(docs, 4, 4).orderBy("doc_id").collect()
    prints = np.array([r.simhash for r in rows]).astype(np.int64).view(np.uint64)
    assert prints.tolist() == [plain_fingerprint(t) for t in texts]
    assert [r.component_id for r in rows] == plain_components(prints, 4).tolist()


def test_trie_join_of_a_dense_group():
    draw = np.random.default_rng(3)
    prints = np.zeros(600, np.uint64)
    for _ in range(7):
        prints ^= np.uint64(1) << draw.integers(0, 64, 600).astype(np.uint64)
    group = np.sort(draw.integers(0, 3, 600))
    order = np.lexsort((prints, group))
    prints, group = prints[order], group[order]
    root = simhash.TrieJoin(group, prints, 4).root
    for g in range(3):
        own = np.flatnonzero(group == g)
        assert (root[own] - own[0] == plain_components(prints[own], 4)).all()


@pytest.mark.parametrize("hubs", [100_000, 10, 0.5])
def test_long_chain_and_star(spark, monkeypatch, hubs):
    monkeypatch.setattr(components, "MOST_HUBS", hubs)
    edges = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(30)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a LONG, b LONG")).collect()}
    assert found == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(30)}


def test_rows_of_a_hub_do_not_meet_in_one_task(spark):
    edges = spark.range(100_000, numPartitions=8).selectExpr("0 AS a", "id + 1 AS b", "'kept' AS c")
    tasks = with_least(edges).groupBy("m", "c", F.spark_partition_id().alias("task")).count().collect()
    assert {(r.m, r.c) for r in tasks} == {(1, "kept")} and max(r["count"] for r in tasks) < 20_000


def test_working_tables_are_removed(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir()) if folder.exists() else set()
    found = simhash.near_duplicates(documents(spark, ["same text here"] * 3), 4, 4)
    assert [p.name.rsplit("-", 1)[0] for p in set(folder.iterdir()) - before] == ["near-duplicates"]
    assert {r.component_id for r in found.collect()} == {0}


def test_no_documents(spark):
    assert simhash.near_duplicates(documents(spark, []), 4, 4).count() == 0
