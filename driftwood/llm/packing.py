"""Pack tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of its pieces' squared lengths). Pieces are placed from long to short. Each
goes to the open sequence that, by the weighted norm of what would remain of
the capacities, it fills best, among those with room in all three.

Pieces are packed in blocks of bounded size, dealt by a hash, so that blocks
pack in parallel; a block leaves at most a few sequences part-filled among
thousands.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm.frames import by_bytes, text_or_empty
from driftwood.llm.tokens import encoder
from driftwood.session import materialize

SEQUENCE_TOKENS = 2048
# Pieces to a block on average: its sequences' capacities fit in a few MB.
BLOCK_PIECES = 20_000
# Weights of the remaining tokens, documents and attention cost, each as a
# share of its capacity. Tokens decide; the others break ties.
WEIGHTS = (1.0, 1e-5, 1e-5)


def best_fit(lengths: np.ndarray, capacity: tuple[float, float, float],
             weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    ``capacity`` holds a sequence's tokens, documents and attention cost. A
    piece that exceeds one of them alone gets a sequence of its own.
    """
    n = len(lengths)
    sequence, offset = np.zeros(n, np.int64), np.zeros(n, np.int64)
    full, scale = np.array(capacity, float), np.array(weights, float)
    left, numbers = np.empty((n, 3)), np.empty(n, np.int64)  # of the open sequences
    is_open = made = 0
    order = np.argsort(-lengths, kind="stable")
    shortest = float(lengths[order[-1]]) if n else 0.0
    least = np.array([shortest, 1.0, shortest**2])
    for piece in order:
        need = np.array([lengths[piece], 1.0, float(lengths[piece]) ** 2])
        rest = left[:is_open] - need
        fits = np.flatnonzero((rest >= 0).all(axis=1))
        if len(fits):
            at = fits[np.argmin(((rest[fits] / full) ** 2) @ scale)]
        else:
            at, is_open = is_open, is_open + 1
            left[at], numbers[at], made = full, made, made + 1
        sequence[piece], offset[piece] = numbers[at], full[0] - left[at, 0]
        left[at] -= need
        if (left[at] < least).any():  # nothing more fits: the last open one takes its row
            is_open -= 1
            left[at], numbers[at] = left[is_open], numbers[is_open]
    return sequence, offset


def pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
           tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids with the end id 0, cut into pieces of ``tokens``:
    ``key``, ``piece``, ``start``, ``length`` and ``ids_crc32``."""
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches):
        for batch in by_bytes(batches, "text"):
            ids, starts = encoder(tokenizer).encode(batch.column("text"))
            sizes = np.diff(starts)
            count = -(-sizes // tokens)
            row = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            length = np.minimum(tokens, sizes[row] - piece * tokens)
            begin = starts[row] + piece * tokens
            sums = [zlib.crc32(ids[a:a + b]) for a, b in zip(begin, length)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row)), pa.array(piece, pa.int32()),
                 pa.array(piece * tokens), pa.array(length), pa.array(sums, pa.int64())],
                ["key", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(key).alias("key"), text_or_empty(text).alias("text"))
    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids_crc32 long"
                           ).withColumnRenamed("key", key)


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         tokens: int = SEQUENCE_TOKENS, documents: int | None = None,
         attention: int | None = None, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Pack all texts into few sequences of at most ``tokens`` tokens.

    Only texts of more than ``tokens`` ids are cut. ``documents`` and
    ``attention`` bound a sequence's pieces and the sum of their squared
    lengths; without them these bounds never bind. Returns a row per piece:
    the columns of ``pieces``, ``sequence_id`` and ``offset``, the piece's
    place there. A null text counts as empty and is one end id. Repeated rows
    are packed each; null keys are keys like any other.
    """
    capacity = (tokens, documents or tokens, attention or tokens**2)
    cut = materialize(pieces(docs, tokenizer, key, text, tokens), "pieces")
    blocks = 1 + cut.count() // block_pieces
    dealt = cut.withColumn("block", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), F.lit(blocks)))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values([key, "piece", "ids_crc32"], ignore_index=True)
        number, offset = best_fit(frame["length"].to_numpy(), capacity)
        frame["sequence_id"] = frame.pop("block") * 2**32 + number
        frame["offset"] = offset
        return frame

    kind = docs.schema[key].dataType.simpleString()
    return dealt.groupBy("block").applyInPandas(
        place, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long,"
               " sequence_id long, offset long")
