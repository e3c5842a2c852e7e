"""Near-duplicate documents by SimHash, found through covering anchor points.

Fingerprints of 64 bits link if they differ in few bits. The anchors are pairs
of codewords of the binary Golay code, one for each of two 23-bit halves of a
fingerprint's first 46 bits. Every 23-bit word lies within 3 bits of exactly
one codeword, so each fingerprint has one nearest anchor, its home. Whatever
differs from it by ``distance`` bits lies within that many more bits of the
same anchor. So each fingerprint is also sent to all anchors within the
covering radius plus the distance, and meets there the fingerprints at home:
no link is missed, and each is found once.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.components import components
from driftwood.llm.frames import by_bytes, free_name, text_or_empty
from driftwood.operators.joins import broadcast_if_small
from driftwood.session import materialize

SHINGLE_WORDS = 3
DISTANCE = 2
HASH_SEED = 42

# Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b101011100011
LENGTH, CHECK_BITS, RADIUS = 23, 11, 3


def fingerprints(texts: list[str], shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text.

    Words are what stands between ASCII white space, with A-Z in lower case. A
    bit is set if it is in over half of the hashes of the text's shingles,
    repeats included. A text of fewer words is one shingle; one of no words
    gets zero.
    """
    hashes: list[int] = []
    starts = []
    for text in texts:
        starts.append(len(hashes))
        words = text.encode().lower().split()
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        last = ends[min(shingle, len(words)) - 1:].tolist() if words else []
        first = [0, *(ends[:len(last) - 1] + 1).tolist()]
        hashes += [xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(first, last)]
    counts = np.diff([*starts, len(hashes)])
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        sums = np.add.reduceat(bits, np.array(starts)[some], axis=0, dtype=np.int64)
        out[some] = np.packbits(2 * sums > counts[some, None], axis=1).view(">u8").ravel()
    return out


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial: zero for codewords."""
    rest = words.astype(np.int64)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ GOLAY << bit - CHECK_BITS, rest)
    return rest


@lru_cache(maxsize=4)
def patterns(distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each syndrome, the differences from a word to the codewords within
    the covering radius plus ``distance``, and by how much each exceeds the radius."""
    made = [(sum(1 << b for b in bits), max(0, n - RADIUS))
            for n in range(RADIUS + distance + 1) for bits in combinations(range(LENGTH), n)]
    words, over = (np.array(x, np.int64) for x in zip(*made))
    of = syndrome(words)
    return [(words[of == s], over[of == s]) for s in range(1 << CHECK_BITS)]


def anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and whether it is the home, for every anchor of each fingerprint."""
    table, mask = patterns(distance), (1 << LENGTH) - 1
    halves = [(prints >> np.uint64(shift)).astype(np.int64) & mask for shift in (0, LENGTH)]
    rows, found, home = [], [], []
    for i, (a, b, s, t) in enumerate(zip(*halves, *map(syndrome, halves))):
        (left, over), (right, more) = table[s], table[t]
        total = over[:, None] + more
        x, y = np.nonzero(total <= distance)
        rows.append(np.full(len(x), i))
        found.append((a ^ left[x]) | (b ^ right[y]) << LENGTH)
        home.append(total[x, y] == 0)
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, found, home))


def fingerprint_table(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``print`` (the fingerprint as a signed 64-bit integer) of each
    row; a null text counts as empty."""
    kind = docs.schema[key].dataType.simpleString()

    def hashed(batches):
        for batch in by_bytes(batches, "text", 2 << 20):
            prints = fingerprints(batch.column("text").to_pylist(), shingle)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))],
                                             ["id", "print"])

    return docs.select(F.col(key).alias("id"), text_or_empty(text).alias("text")).mapInArrow(
        hashed, f"id {kind}, print long")


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs ``a`` and ``b`` of distinct fingerprints (column ``print``, each
    once) that differ in at most ``distance`` bits."""

    def spread(batches):
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                own = part.column("print").to_numpy()
                rows, found, home = anchors(own.view(np.uint64), distance)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(own[rows]), pa.array(home.astype(bool))],
                    ["anchor", "print", "home"])

    sent = prints.select("print").mapInArrow(spread, "anchor long, print long, home boolean")
    at_home = sent.where("home").select("anchor", F.col("print").alias("a"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    # Sizes are estimated from the fingerprints, of which each makes dozens of
    # rows here, so a side that looks small enough to broadcast may not be.
    return (at_home.hint("merge").join(sent.select("anchor", F.col("print").alias("b")), "anchor")
            .where((F.col("a") < F.col("b")) & near).select("a", "b"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` (the
    smallest key that links reach, the row's own included) of every row.

    Null and empty texts have the fingerprint zero and link like any other.
    Repeated rows each get a row; null keys count only where a component has no
    other, whose id is then null.
    """
    rows = materialize(fingerprint_table(docs, key, text, shingle), "fingerprints")
    groups = materialize(rows.groupBy("print").agg(F.min("id").alias("least")), "fingerprint-groups")
    roots = components(links(groups, distance))
    # All sides grow with the documents: none is broadcast.
    rooted = groups.hint("merge").join(roots, groups["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.select("print", "root").hint("merge").join(least, "root").select("print", "component_id")
    return rows.hint("merge").join(named, "print").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text",
             shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` without the near duplicates of documents with a smaller key.

    Rows that share a key stay or go together; rows with a null key stay.
    """
    found = near_duplicates(docs, key, text, shingle, distance)
    name = free_name(docs, "dropped")
    later = found.where(F.col(key) != F.col("component_id")).select(F.col(key).alias(name)).distinct()
    return docs.join(broadcast_if_small(later), F.col(key) == F.col(name), "left_anti")
