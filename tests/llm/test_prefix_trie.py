"""Prefix trie: equal to a plain dictionary of all beginnings, odd rows included."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from driftwood.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string, key int"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * size
    ends = {n: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n)) for n, m in members.items()}
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items())


def nodes(df) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.mark.parametrize("ranges", ["1", "13"])
def test_equals_plain_dictionary(spark, ranges):
    # Made-up chat turns: few different texts, so that beginnings are shared.
    draw = random.Random(5)
    talks = {c: [(draw.choice(["user", "bot"]), draw.choice(["", "é", "hi", "a b"])) for _ in range(draw.randrange(6))]
             for c in range(300)}
    talks |= {c: [("user", "hi")] * 3 for c in range(300, 420)}  # a large group of copies
    talks[7] = [("user", "x" * 50_000)] + [("bot", "hi")] * 700
    rows = [(c, t, *turn, "old", 1) for c, turns in talks.items() for t, turn in enumerate(turns)]
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
        assert nodes(prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids)) == plain(talks)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before[1])


def test_odd_rows(spark):
    rows = [(1, 2, "user", "b", None, None), (1, None, None, None, None, None), (1, 2, "user", "b", None, None),
            (2, 0, "", "", None, None), (None, 0, "user", "lost", None, None)]
    turns = spark.createDataFrame(rows, TURNS)
    want = plain({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]})
    assert nodes(prefix_trie.prefix_trie(turns)) == want
    assert nodes(prefix_trie.prefix_trie(turns.limit(0))) == []
