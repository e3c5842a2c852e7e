"""Periodic runs: equal to a direct search of all stretches and periods."""

from __future__ import annotations

import random

import pyarrow as pa

from driftwood.llm import periodic_runs


def plain(words: list[str], least: int) -> list[tuple[int, int, int]]:
    """Every stretch with a period that no word extends, by its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def check(texts: list[str | None], least: int) -> None:
    got = periodic_runs.collapse(pa.array(texts, pa.string()), least).to_pylist()
    for text, row in zip(texts, got, strict=True):
        words = (text or "").split()
        runs = plain(words, least)
        assert [tuple(r.values()) for r in row["runs"]] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_equals_direct_search():
    draw = random.Random(3)
    texts = [" ".join(draw.choice("ab"[:draw.choice([1, 2, 2])] + "c" * draw.randrange(2)) for _ in range(draw.randrange(70)))
             for _ in range(400)]
    for _ in range(100):  # made-up texts with planted repeats, some inside each other
        words = [draw.choice("abcdefgh") for _ in range(draw.randrange(1, 9))] * draw.randrange(1, 7)
        words = (words + [draw.choice("xyz")]) * draw.randrange(1, 4)
        texts.append(" ".join([draw.choice("pqr") for _ in range(draw.randrange(5))] + words + words[:draw.randrange(9)]))
    for least in (1, 4, 7, 12):
        check(texts, least)


def test_odd_and_long_texts():
    check([None, "", " \n\t", "a", "b " * 900, "x y\tz\n" * 300 + "x y", "é " * 11, "é " * 12,
           " ".join(f"same words stand here again {i}" for i in range(300))], 12)
    long = ["b " * 300_000, "x y\tz\n" * 40_000 + "x y", " ".join(f"same words stand here again {i}" for i in range(30_000))]
    got = periodic_runs.collapse(pa.array(long)).to_pylist()
    assert [[tuple(r.values()) for r in row["runs"]] for row in got] == [[(0, 300_000, 1)], [(0, 120_002, 3)], []]
    assert [row["collapsed"] for row in got] == ["b", "x y z", long[2]]


def test_columns(spark):
    rows = [(1, "a b " * 9, "old", "k"), (1, "a b " * 9, "old", "k"), (None, None, None, None), (2, "", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, kept string")
    out = periodic_runs.collapse_runs(docs)
    assert out.columns == ["doc_id", "text", "kept", "runs", "collapsed"]
    assert sorted((r.doc_id or 0, r.collapsed, [tuple(x) for x in r.runs]) for r in out.collect()) == [
        (0, "", []), (1, "a b", [(0, 18, 2)]), (1, "a b", [(0, 18, 2)]), (2, "", [])]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
