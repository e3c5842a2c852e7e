"""Exact deduplication of incoming documents against immutable snapshots.

A snapshot stores one row per distinct text and a static filter for each shard
of its digests. Incoming texts are grouped among themselves first; the filters
then tell which groups the snapshot may hold, and only those look up their
exact bucket, where the bytes of both texts are compared. New texts, the bulk
of a batch, cost a filter look-up and never meet the snapshot's texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.llm import fuse_filter
from driftwood.llm.frames import text_or_empty
from driftwood.operators.joins import broadcast_if_small
from driftwood.session import materialize

# Snapshot rows per filter: at most 150 kB each, many filters to a task. Also
# about the most incoming rows that are looked up together.
SHARD_KEYS = 1 << 16


def digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``digest`` (SHA-256 of the UTF-8 text; null counts as empty)."""
    return docs.select(F.col(key).alias("id"), F.unhex(F.sha2(text_or_empty(text), 256)).alias("digest"))


def groups(rows: DataFrame) -> DataFrame:
    """One row per distinct digest: its largest ``id`` and number of rows."""
    return rows.groupBy("digest").agg(F.max("id").alias("id"), F.count(F.lit(1)).alias("n"))


def _digest_keys(column: pa.Array) -> np.ndarray:
    """The first eight bytes of each digest."""
    packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)
    return np.ascontiguousarray(packed[:, :8]).view("<u8").ravel()


def _sharded(rows: DataFrame, shards: int) -> DataFrame:
    """Rows with the shard that their digest's last bytes name."""
    return rows.withColumn("shard", F.pmod(F.hash(F.substring("digest", 25, 8)), F.lit(shards)))


def build_filters(snapshot: DataFrame, shards: int) -> DataFrame:
    """``shard`` and ``filter`` for each shard of a snapshot's groups that has rows."""

    def build(table: pa.Table) -> pa.Table:
        keys = _digest_keys(table.column("digest").combine_chunks())
        return pa.table({"shard": table.column("shard").slice(0, 1),
                         "filter": pa.array([fuse_filter.build(keys)], pa.binary())})

    return (_sharded(snapshot.select("digest"), shards).groupBy("shard")
            .applyInArrow(build, "shard int, filter binary"))


def _dealt(incoming: DataFrame, shards: int, parts: int) -> DataFrame:
    """Incoming groups with their shard and one of its ``parts``."""
    return _sharded(incoming, shards).withColumn("part", F.pmod(F.hash(F.substring("digest", 17, 8)), F.lit(parts)))


def screen(incoming: DataFrame, filters: DataFrame, shards: int, parts: int = 1) -> DataFrame:
    """The incoming groups that the snapshot's filters don't rule out.

    Each shard's incoming groups are looked up in ``parts`` parts, which all get
    the shard's filter, so that a batch may be far larger than the snapshot.
    """

    def ask(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return left.slice(0, 0)
        maybe = fuse_filter.contains(right.column("filter")[0].as_py(),
                                     _digest_keys(left.column("digest").combine_chunks()))
        return left.filter(pa.array(maybe))

    left = _dealt(incoming, shards, parts)
    right = filters.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return (left.groupBy("shard", "part").cogroup(right.groupBy("shard", "part"))
            .applyInArrow(ask, left.schema).drop("shard", "part"))


def split_sizes(snapshot_rows: int, incoming_rows: int, shard_keys: int = SHARD_KEYS) -> tuple[int, int]:
    """The number of shards for a snapshot, and of parts for each shard's incoming rows."""
    shards = 1 + snapshot_rows // shard_keys
    return shards, 1 + incoming_rows // (shards * shard_keys)


def same_bytes(pairs: DataFrame, docs: DataFrame, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """The pairs (``id``, ``old_id``) whose texts are equal byte for byte.

    Texts are fetched for the ids of the pairs only; other texts under the same
    id, such as an older version, don't count.
    """
    wanted = pairs.select(F.explode(F.array("id", "old_id")).alias("want"), "digest").distinct()
    texts = docs.select(F.col(key).alias("want"), text_or_empty(text).cast("binary").alias("bytes"))
    found = texts.join(broadcast_if_small(wanted), "want").where(F.unhex(F.sha2("bytes", 256)) == F.col("digest"))
    equal = (found.groupBy("digest").agg(F.count_distinct("bytes").alias("texts"))
             .where(F.col("texts") == 1).select("digest"))
    return pairs.join(equal, "digest", "left_semi")


def dedup(snapshot: DataFrame, incoming: DataFrame, key: str = "doc_id", text: str = "text",
          shard_keys: int = SHARD_KEYS) -> DataFrame:
    """Deduplicate incoming documents against a snapshot and among themselves.

    Returns a row for each row of both tables: ``key``; ``keep_id``, the largest
    key among the rows with an equal text; ``group_size``, their number;
    ``kept``, whether the row's key is that one; and ``text_sha256``. A null
    text counts as empty. Rows that repeat both key and text can't be told
    apart and get the same answer; where all keys of a group are null,
    ``keep_id`` is null and its rows are kept. Either table may be empty.
    """
    rows = materialize(digests(snapshot, key, text).withColumn("new", F.lit(False)).unionByName(
        digests(incoming, key, text).withColumn("new", F.lit(True))), "digests")
    old, new = (groups(rows.where(F.col("new") == side)) for side in (False, True))
    shards, parts = split_sizes(*(rows.where(F.col("new") == side).count() for side in (False, True)), shard_keys)
    maybe = screen(new, build_filters(old, shards), shards, parts)
    pairs = materialize(maybe.join(
        old.select("digest", F.col("id").alias("old_id"), F.col("n").alias("old_n")), "digest"), "pairs")
    texts = snapshot.select(key, text).unionByName(incoming.select(key, text))
    both = materialize(same_bytes(pairs, texts, key, text).select(
        "digest", F.greatest("id", "old_id").alias("all_id"),
        (F.col("n") + F.col("old_n")).alias("all_n")), "merged")

    def judged(side: bool, own: DataFrame) -> DataFrame:
        merged = own.join(both, "digest", "left").select(
            "digest", F.coalesce("all_id", "id").alias("keep_id"),
            F.coalesce("all_n", "n").alias("group_size"))
        return rows.where(F.col("new") == side).join(merged, "digest")

    return judged(False, old).unionByName(judged(True, new)).select(
        F.col("id").alias(key), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
