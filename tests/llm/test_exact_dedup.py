"""Exact deduplication and its filters against plain Python sets and groups."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from driftwood.llm import exact_dedup, fuse_filter

DOCS = "doc_id long, text string, digest string, n int"


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1000, 60_000])
def test_filter_holds_every_key_and_few_others(size):
    keys = np.random.default_rng(size).integers(0, 2**63, size + 50_000).astype(np.uint64)
    built = fuse_filter.build(np.concatenate([keys[:size], keys[:size // 2]]))
    assert fuse_filter.contains(built, keys[:size]).all()
    assert fuse_filter.contains(built, keys[size:]).sum() < 12
    assert size < 1000 or len(built) < 3.2 * size


def test_dedup_equals_grouping_by_text(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", "a", "A", "a ", "é", "é", "x" * 200_000]
    # "copy" makes up about half of the rows.
    rows = [(i, "copy" if rng.random() < 0.5 else texts[rng.integers(8)] if i % 3 else f"own {i}", "d", i)
            for i in range(400)] + [(None, "a", "d", 0), (None, "alone", "d", 0)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    old = docs.where("doc_id < 150 or doc_id is null")
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[t or ""].append(i)

    def want(i, t):
        ids = [x for x in groups[t or ""] if x is not None]
        keep = max(ids, default=None)
        return i, keep, len(groups[t or ""]), i == keep, hashlib.sha256((t or "").encode()).hexdigest()

    got = exact_dedup.dedup(old, docs.where("doc_id >= 150"), shard_keys=40)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted((want(i, t) for i, t, *_ in rows), key=repr)


def test_changed_text_under_an_old_id(spark):
    old = spark.createDataFrame([(1, "a", "", 0), (2, "b", "", 0)], DOCS)
    new = spark.createDataFrame([(1, "changed", "", 0), (3, "a", "", 0)], DOCS)
    got = sorted((r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.dedup(old, new).collect())
    assert got == [(1, 1, 1), (1, 3, 2), (2, 2, 1), (3, 3, 2)]


def test_large_batch_for_a_small_snapshot(spark):
    ids = spark.range(4000).selectExpr("id doc_id", "string(id) text")
    new, old = exact_dedup.groups(exact_dedup.digests(ids)), exact_dedup.groups(exact_dedup.digests(ids.limit(30)))
    shards, parts = exact_dedup.split_sizes(30, 4000, shard_keys=100)
    sizes = exact_dedup._dealt(new, shards, parts).groupBy("shard", "part").count().collect()
    assert max(r["count"] for r in sizes) < 200
    found = exact_dedup.screen(new, exact_dedup.build_filters(old, shards), shards, parts)
    assert found.join(old, "digest").count() == 30 and found.count() < 40


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "", 0), (2, "a", "", 0)], DOCS)
    none = docs.limit(0)
    assert [r.keep_id for r in exact_dedup.dedup(none, docs).collect()] == [2, 2]
    assert [r.keep_id for r in exact_dedup.dedup(docs, none).collect()] == [2, 2]
    assert exact_dedup.dedup(none, none).count() == 0
