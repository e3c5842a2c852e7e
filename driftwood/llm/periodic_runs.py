"""Stretches of words that repeat periodically, found and collapsed in every text.

A run is a stretch with a smallest period ``q`` (words ``q`` apart are equal) that
spans two periods and a least length, and that no neighbouring word extends.
Where a run starts at ``s``, the words from ``s`` and from ``s + q`` on agree up to
the run's end and differ before ``s``: they are a maximal pair. The suffixes of a
text, sorted, form a tree of intervals that share their first words. It is walked
from the longest shared beginnings up, and each interval keeps its positions in
order, each in the class of the word to its left. When intervals join, neighbours
of different classes that come from different sides are maximal pairs, and those
no farther apart than the words they share are exactly the runs.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.frames import by_bytes, free_name

MIN_WORDS = 12
WHITE_SPACE = "\t\n\x0b\x0c\r"
FOUND = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in a row, and where each text's words start, with
    one start more than texts."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    for mark in WHITE_SPACE:
        texts = pc.replace_substring(texts, mark, " ")
    parts = pc.split_pattern(texts, " ")
    flat = parts.flatten()
    real = np.asarray(pc.greater(pc.binary_length(flat), 0))
    before = np.concatenate([[0], np.cumsum(real)])
    offsets = np.asarray(parts.offsets)
    return flat.filter(pa.array(real)), before[offsets - offsets[0]]


def repeating_texts(ids: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    """The texts in which some ``words`` words in a row may occur twice.

    Hashes are compared, which can only err towards keeping a text.
    """
    if len(ids) < words:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    gram = text[:len(ids) - words + 1].astype(np.uint64)
    for i in range(words):
        gram = (gram ^ mixed[i:i + len(gram)]) * np.uint64(0xD6E8FEB86659FD93)
        gram ^= gram >> np.uint64(32)
    inside = text[:len(gram)] == text[words - 1:]
    gram, text = gram[inside], text[:len(gram)][inside]
    slot = (gram >> np.uint64(42)).astype(np.int64)
    often = np.bincount(slot)[slot] > 1
    gram, text = gram[often], text[often]
    order = np.argsort(gram)
    same = np.flatnonzero(np.diff(gram[order]) == 0)
    return np.unique(text[order[same]])


def sorted_suffixes(ids: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all suffixes, text by text in ascending order, and how many
    first words each shares with the one before it in the same text.

    Groups of suffixes that agree in 1, 2, 4, ... words are split until none is
    left with two members; the groups of every step then give the shared words.
    ``ids`` ends each text with a word that occurs nowhere else.
    """
    n = len(ids)
    order = np.lexsort((ids, text))
    new = np.ones(n, bool)
    new[1:] = (np.diff(ids[order]) != 0) | (np.diff(text[order]) != 0)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    steps, width = [rank], 1
    while True:
        size = np.bincount(rank, minlength=n)
        open_places = np.flatnonzero(size[rank[order]] > 1)
        if not len(open_places):
            break
        found = order[open_places]
        key = rank[found] * n + rank[found + width]
        by_key = np.argsort(key, kind="stable")
        found, key = found[by_key], key[by_key]
        order[open_places] = found
        new = np.ones(len(key), bool)
        new[1:] = np.diff(key) != 0
        rank = rank.copy()
        rank[found] = np.maximum.accumulate(np.where(new, open_places, 0))
        steps.append(rank)
        width *= 2
    shared = np.zeros(n, np.int64)
    a, b, at = order[:-1].copy(), order[1:].copy(), np.arange(1, n)
    for power, step in reversed(list(enumerate(steps))):
        width = 1 << power
        same = step[a] == step[b]
        shared[at[same]] += width
        a[same] += width
        b[same] += width
    return order, shared


def runs_of(sorted_suffixes: list[int], shared: list[int], left: list[int], least: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of one text.

    ``shared`` says how many first words each suffix shares with the one before
    it, ``left`` the class of the word before each position.
    """
    runs = []

    def join(a: list[int], b: list[int], words: int) -> list[int]:
        """Both intervals' positions; they share ``words`` words and no more."""
        if len(a) < len(b):
            a, b = b, a
        for position in b:
            insort(a, position)
        same_side = set(b) if len(b) > 1 else ()
        for position in b:
            at = bisect_left(a, position)
            for other in a[max(at - 1, 0):at] + a[at + 1:at + 2]:
                period = abs(other - position)
                if (period <= words and period + words >= least and left[other] != left[position]
                        and other not in same_side):
                    runs.append((min(other, position), period + words, period))
        return a

    open_intervals: list[tuple[int, list[int]]] = []
    last: list[int] = []
    for position, words in zip(sorted_suffixes, shared):
        while open_intervals and open_intervals[-1][0] > words:
            depth, positions = open_intervals.pop()
            last = join(positions, last, depth)
        if open_intervals and open_intervals[-1][0] == words:
            last = join(open_intervals.pop()[1], last, words)
        if 2 * words >= least:
            open_intervals.append((words, last))
        last = [position]
    while open_intervals:
        depth, positions = open_intervals.pop()
        last = join(positions, last, depth)
    return sorted(runs)


def batch_runs(ids: np.ndarray, starts: np.ndarray, least: int) -> dict[int, list[tuple[int, int, int]]]:
    """Runs by text number, for the texts whose words ``ids`` and ``starts`` hold."""
    half = -(-least // 2)  # a run's first and second period on share that many words at least
    chosen = repeating_texts(ids, starts, half)
    if not len(chosen):
        return {}
    end = int(ids.max()) + 1
    parts = [part for i in chosen.tolist() for part in (ids[starts[i]:starts[i + 1]], [end + i])]
    joined = np.concatenate(parts)
    sizes = starts[chosen + 1] - starts[chosen] + 1
    bases = np.concatenate([[0], np.cumsum(sizes)])
    order, shared = sorted_suffixes(joined, np.repeat(np.arange(len(chosen)), sizes))
    near = shared >= half
    near[:-1] |= near[1:]
    order, shared = order[near], shared[near]
    cuts = np.searchsorted(np.searchsorted(bases, order, side="right") - 1, np.arange(len(chosen) + 1))
    found = {}
    for i, text in enumerate(chosen.tolist()):
        if cuts[i] < cuts[i + 1]:
            part = slice(cuts[i], cuts[i + 1])
            left = [-1, *joined[bases[i]:bases[i + 1] - 1].tolist()]
            runs = runs_of((order[part] - bases[i]).tolist(), shared[part].tolist(), left, least)
            if runs:
                found[text] = runs
    return found


def collapse(texts: pa.Array, least: int = MIN_WORDS) -> pa.StructArray:
    """``runs`` and ``collapsed`` of each text."""
    words, starts = split_words(texts)
    coded = words.dictionary_encode()
    found = batch_runs(np.asarray(coded.indices).astype(np.int64), starts, least)
    kept = np.ones(len(words), bool)
    for text, runs in found.items():
        for start, length, period in runs:
            kept[starts[text] + start + period:starts[text] + start + length] = False
    before = np.concatenate([[0], np.cumsum(kept)])
    lists = pa.ListArray.from_arrays(pa.array(before[starts], pa.int32()), words.filter(pa.array(kept)))
    listed = [[dict(zip(("start", "length", "period"), run)) for run in found.get(i, ())] for i in range(len(texts))]
    runs = pa.array(listed, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])))
    return pa.StructArray.from_arrays([runs, pc.binary_join(lists, " ")], ["runs", "collapsed"])


def collapse_runs(docs: DataFrame, text: str = "text", least: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` in place of any such columns.

    ``runs`` lists the text's runs of ``least`` words or more (start, length and
    period in words, by start, then period). ``collapsed`` is the text without the
    words that any run holds after its first period, joined by one space. Words
    are what stands between ASCII white space. A null text is an empty one: no
    runs, and nothing left.
    """
    out = free_name(docs, "periodic")

    def judge(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([pc.fill_null(texts, "")], ["text"])
        parts = [collapse(part.column("text"), least) for part in by_bytes([rows], "text")]
        return pa.concat_arrays(parts) if parts else collapse(texts, least)

    found = docs.withColumn(out, F.arrow_udf(judge, FOUND)(F.col(text).cast("string")))
    keep = [f"`{c}`" for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    return found.select(*keep, F.col(out)["runs"].alias("runs"), F.col(out)["collapsed"].alias("collapsed"))
