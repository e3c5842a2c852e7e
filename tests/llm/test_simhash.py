"""SimHash near duplicates against a brute-force version over small corpora."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from driftwood.llm import simhash
from driftwood.llm.components import components
from driftwood.session import materialize

DOCS = "doc_id long, text string, dropped string, fingerprint int"


def plain(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(prints):
    """Component id by row, by comparing all pairs."""
    ids = list(prints)
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (prints[i] ^ prints[j]).bit_count() <= 2 and root[i] < root[j]:
                    root[j], changed = root[i], True
    return root


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = {0, 2**64 - 1}
    for s in map(int, seeds):
        for _ in range(25):  # a walk of one to three bits a step
            prints.add(s)
            for b in rng.integers(0, 64, rng.integers(1, 4)):
                s ^= 1 << int(b)
    ints = sorted(np.array(sorted(prints), np.uint64).view(np.int64).tolist())
    got = simhash.links(spark.createDataFrame([(p,) for p in ints], "print long")).collect()
    want = {(a, b) for a in ints for b in ints
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert sorted(map(tuple, got)) == sorted(want)


def test_links_never_broadcast_anchors(spark, capsys):
    # A small stored table: each of its fingerprints makes dozens of anchors.
    prints = materialize(spark.range(100).withColumnRenamed("id", "print"), "prints")
    simhash.links(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    base = " ".join(f"w{n}" for n in rng.integers(0, 500, 300))
    texts = [None, "", " \n", "One", "one", "one TWO", "é É x", "same " * 50, "x" * 300_000]
    rows = [(i, texts[i % 9], "t", 1) for i in range(40)]
    for i in range(40, 90):  # edits at the end, some of them equal
        rows.append((i, base + f" tail {i % 13}", "t", 1))
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    prints = {i: plain(t) for i, t, *_ in rows}
    want = grouped(prints)
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == want
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 160)] + [(300, 300), (None, 5)]
    got = components(spark.createDataFrame(path[::-1] + star + path[:5], "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {
        **dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 160), 100)}
    assert len(got) == 121
