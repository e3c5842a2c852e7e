"""Line deduplication against comparing every pair of lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from driftwood.llm import line_dedup

DOCS = "doc_id long, text string, line_key string, lines int"


def plain(rows):
    """Texts by key after removing each line with an earlier match."""
    seen, out = [], {}
    for key, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            words = {w for w in line.split(" ") if w}
            if not words or not any(len(words & s) >= 0.8 * len(words | s) - 1e-9 for s in seen):
                kept.append(line)
            seen.append(words)
        out[key] = "\n".join(kept)
    return out


def test_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    passage = [f"p{n}" for n in range(25)]
    rows = []
    for i in range(90):
        lines = []
        for _ in range(rng.integers(1, 7)):
            kind = rng.integers(5)
            if kind == 0:
                lines.append(["All rights reserved", "", " ", "a", "a b", "b a  a"][rng.integers(6)])
            elif kind == 1:  # the passage with up to five words changed
                own = list(passage)
                for at in rng.integers(0, 25, rng.integers(0, 6)):
                    own[at] = f"x{rng.integers(40)}"
                lines.append(" ".join(own))
            else:
                lines.append(" ".join(f"w{n}" for n in rng.zipf(1.3, rng.integers(1, 14)) % 300))
        rows.append((i, "\n".join(lines)))
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], DOCS).repartition(5)
    out = line_dedup.dedup_lines(docs)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == plain(rows)


def test_different_texts_under_one_key(spark):
    rows = [(1, "a b c", "k", 1), (2, "a b c\nd e f", "k", 1), (2, "g h i\nj k l", "k", 1)]
    got = line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, "a b c"), (2, "d e f"), (2, "g h i\nj k l")]


def test_odd_rows(spark):
    long = "word " * 60_000
    rows = [(1, None, "k", 1), (2, "", "k", 1), (3, "a b c", "k", 1), (3, "a b c", "k", 1),
            (None, "a b c", None, None), (5, long, "k", 1), (6, "word\na b c", "k", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted(((r.doc_id or 0, r.text) for r in line_dedup.dedup_lines(docs).collect()), key=repr)
    assert got == [(0, "a b c"), (1, None), (2, ""), (3, "a b c"), (3, "a b c"), (5, long), (6, "")]
    assert line_dedup.dedup_lines(docs.limit(0)).count() == 0


def test_lines_that_match_share_a_key():
    rng = np.random.default_rng(5)
    for n in [4, 5, 7, 8, 15, 16, 31, 33, 60, 64, 200]:
        for _ in range(20):
            words = [f"w{i}" for i in rng.choice(5000, n, replace=False)]
            gone = int(rng.integers(0, n // 5 + 1))
            new = int(np.floor((n - gone) / 0.8 + 1e-9)) - n
            other = words[gone:] + [f"x{i}" for i in range(max(new, 0))]
            line, key = line_dedup.block_keys(pa.array([" ".join(words), " ".join(other)]), 0.8)
            assert set(key[line == 0]) & set(key[line == 1]) or set(words) == set(other)


def test_lines_of_common_words_share_few_keys():
    rng = np.random.default_rng(7)
    # Each word is in some 25 of the lines, so a key of one word would be shared.
    lines = [" ".join(f"word{i}" for i in rng.choice(3000, 40, replace=False)) for _ in range(2000)]
    line, key = line_dedup.block_keys(pa.array(lines), 0.8)
    assert len(np.unique(key)) > 0.95 * len(key)


def test_lone_pairs_of_near_copies(spark):
    rng = np.random.default_rng(3)
    first = [[f"w{i}" for i in rng.choice(100_000, 40, replace=False)] for _ in range(60)]
    rows = [(i, " ".join(words), "k", 1) for i, words in enumerate(first)]
    rows += [(100 + i, " ".join([*words[:37], "x", "y", f"z{i}"]), "k", 1) for i, words in enumerate(first)]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: text if i < 100 else "" for i, text, *_ in rows}
