"""Joins against tables whose size is measured before they are broadcast."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds on a side that may be broadcast: a per-file, per-station or
# per-label table stays far below them.  Beyond either bound the join stays a
# shuffle join, where adaptive execution splits skewed keys.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_TAG = "size_check_id"
# Sides persisted for measuring, until released.
_held: list[DataFrame] = []


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and approximate bytes (JSON text length) of ``df``, in one pass."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.length(F.to_json(F.struct(*df.columns)))).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` marked for broadcast if it holds at most ``max_rows``
    rows and about ``max_bytes`` bytes; otherwise return it unmarked.

    The side is persisted first, so the measuring pass and the join share one
    computation; lost blocks are recomputed from lineage.  The persisted plan
    carries a unique tag: a later read of the same files (a ledger or listing
    that has grown since) can never be answered from this copy.
    """
    tagged = df.withColumn(_TAG, F.lit(uuid.uuid4().hex)).persist(StorageLevel.MEMORY_AND_DISK)
    _held.append(tagged)
    side = tagged.drop(_TAG)
    rows, size = measured_size(side)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(side)
    return side


def release_measured() -> None:
    """Drop the persisted copies of the sides measured so far.

    Jobs and stream batches call this once their outputs are written; a
    DataFrame still referring to a released side recomputes it.
    """
    while _held:
        _held.pop().unpersist()
