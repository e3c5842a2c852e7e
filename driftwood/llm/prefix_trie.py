"""The trie of all conversation beginnings: what a cache of shared prefixes holds.

Every distinct sequence of first turns is a node. Conversations are written as
paths of turn digests and sorted, so that those that start alike are neighbours.
Each task then takes the neighbours of its range in descending order of the
number of turns they share and joins their groups with union-find: every join
makes, or widens, a node where conversations part. Only the beginnings of a
range's first and last path can go on in another range. These few nodes are
merged across the ranges afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.session import materialize

# A turn in a path: the MD5 digest of its role and text, then the text's bytes.
TURN_BYTES = 24
IDS_PER_PIECE = 50_000
# ``closed`` nodes are complete in their range, ``open`` ones may go on in the
# next; ``ends`` hold ids of conversations that end at an open node.
RECORD = pa.schema([
    ("kind", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()),
    ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("size", pa.int64()), ("ends", pa.string())])
RECORD_SQL = ("kind string, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long,"
              " n_children long, n_leaves long, saved_tokens long, size long, ends string")
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_digest(role: Column, text: Column) -> Column:
    """A turn as ``TURN_BYTES`` bytes in hexadecimal."""
    role, text = (F.coalesce(c.cast("string"), F.lit("")) for c in (role, text))
    return F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)),
                    F.lpad(F.hex(F.octet_length(text)), 16, "0"))


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, its turns in order. ``conversations`` adds ids
    that have no turn."""
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", turn_digest(F.col("role"), F.col("text")).alias("digest")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = F.sort_array(F.collect_list("turn"))
    return rows.groupBy("conv_id").agg(
        F.unhex(F.array_join(F.transform(ordered, lambda t: t["digest"]), "")).alias("path"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN_BYTES:middle * TURN_BYTES] == b[low * TURN_BYTES:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_keys(path: bytes) -> list[bytes]:
    """A digest of every beginning of a path, the empty one first."""
    seen = hashlib.md5()
    keys = [seen.digest()]
    for at in range(0, len(path), TURN_BYTES):
        seen.update(path[at:at + TURN_BYTES])
        keys.append(seen.copy().digest())
    return keys


@dataclass(slots=True)
class Node:
    """The top of a group of neighbouring paths, with sums over what lies below.

    ``keys`` is set if the node may go on in another range; its sums then leave
    out children of which the same is true. ``waiting`` are the records of
    children, which lack their parent's id.
    """

    path: bytes
    depth: int
    conv_id: int
    n_convs: int
    ids: list[int]
    keys: list[bytes] | None
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    waiting: list[dict] = field(default_factory=list)

    def rise(self, depth: int, out: list[dict]) -> None:
        """Move up to ``depth``, leaving a record of every node on the way."""
        while self.depth > depth:
            at = self.depth * TURN_BYTES
            record = {"conv_id": self.conv_id, "depth": self.depth, "n_convs": self.n_convs,
                      "n_children": self.n_children, "size": int.from_bytes(self.path[max(at - 8, 0):at])}
            if self.keys:
                key = self.keys[self.depth]
                record |= {"kind": "open", "key": key, "parent_key": self.keys[self.depth - 1] if self.depth else None,
                           "n_leaves": self.n_leaves, "saved_tokens": self.saved}
                for child in self.waiting:
                    child["parent_key"] = key
                out.extend({"kind": "ends", "key": key, "conv_id": self.ids[i],
                            "ends": ",".join(map(str, self.ids[i:i + IDS_PER_PIECE]))}
                           for i in range(0, len(self.ids), IDS_PER_PIECE))
                self.n_children = self.n_leaves = self.saved = 0
                self.waiting = []
            else:
                self.n_leaves = self.n_leaves or 1
                self.saved += (self.n_convs - 1) * record["size"]
                record |= {"kind": "closed", "n_leaves": self.n_leaves, "saved_tokens": self.saved,
                           "ends": hashlib.sha256(",".join(map(str, self.ids)).encode()).hexdigest()}
                for child in self.waiting:
                    child["parent_conv_id"] = self.conv_id
                self.n_children = 1
                self.waiting = [record]
            out.append(record)
            self.ids = []
            self.depth -= 1

    def join(self, other: Node) -> None:
        """Take in another top of the same node."""
        if len(other.waiting) > len(self.waiting):
            self.waiting, other.waiting = other.waiting, self.waiting
        self.waiting += other.waiting
        self.ids = self.ids or other.ids
        self.keys = self.keys or other.keys
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved += other.saved


def range_forest(sorted_paths: Iterable[tuple[bytes, int]]) -> list[dict]:
    """Records of all nodes of a range of ``(path, conv_id)`` in ascending order."""
    tops: list[Node] = []
    for path, conv_id in sorted_paths:
        if not tops or tops[-1].path != path:
            tops.append(Node(path, len(path) // TURN_BYTES, conv_id, 0, [], None))
        tops[-1].n_convs += 1
        tops[-1].ids.append(conv_id)
    if not tops:
        return []
    for top in (tops[0], tops[-1]):
        top.keys = prefix_keys(top.path)
    out: list[dict] = []
    group = list(range(len(tops)))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    edges = [(shared_turns(a.path, b.path), i) for i, (a, b) in enumerate(zip(tops, tops[1:]))]
    for depth, i in sorted(edges, reverse=True):
        a, b = find(i), find(i + 1)
        tops[a].rise(depth, out)
        tops[b].rise(depth, out)
        tops[a].join(tops[b])
        group[b] = a
    tops[find(0)].rise(-1, out)
    return out


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((path, conv_id) for batch in batches
            for path, conv_id in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()))
    found = range_forest(rows)
    for i in range(0, len(found), 10_000):
        yield pa.RecordBatch.from_pylist(found[i:i + 10_000], RECORD)


def _merge_upwards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the sums of open nodes, which come deepest first, to their parents."""
    below: dict[bytes, list[int]] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children, leaves, saved = below.pop(row["key"], (0, 0, 0))
            row["n_children"] += children
            row["n_leaves"] = row["n_leaves"] + leaves or 1
            row["saved_tokens"] += saved + (row["n_convs"] - 1) * row["size"]
            sums = below.setdefault(row["parent_key"], [0, 0, 0])
            for i, more in enumerate((1, row["n_leaves"], row["saved_tokens"])):
                sums[i] += more
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _hashed_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each key, whose pieces come one after another."""
    key, seen = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["key"] == key:
                seen.update(b",")
            else:
                done += [(key, seen.hexdigest())] if seen else []
                key, seen = row["key"], hashlib.sha256()
            seen.update(row["ends"].encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()),
                                          pa.array([s for _, s in done], pa.string())], ["key", "ends_sha256"])
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([seen.hexdigest()])],
                                         ["key", "ends_sha256"])


def _merged(records: DataFrame) -> DataFrame:
    """The open nodes of all ranges, each once and complete, with ``key`` and
    ``parent_key``. Their number is bounded by ranges times the turns of the
    longest conversation; they stream through one task, deepest first."""
    parts = records.where("kind = 'open'").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.first("size").alias("size"))
    nodes = parts.repartition(1).sortWithinPartitions(F.desc("depth")).mapInArrow(_merge_upwards, parts.schema)
    ends = (records.where("kind = 'ends'").select("key", "conv_id", "ends").repartition("key")
            .sortWithinPartitions("key", "conv_id").mapInArrow(_hashed_ids, "key binary, ends_sha256 string"))
    return nodes.join(ends, "key", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns of the conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. ``conversations`` (``conv_id``) may add conversations without a turn.
    Two turns are equal if role and text are; null counts as empty. Turns go in
    ascending order of ``turn``, null first, then of a digest; repeated rows are
    turns of their own. Rows without a ``conv_id`` are left out. An empty table
    gives an empty trie.

    ``conv_id`` is the node's smallest member, ``depth`` its number of turns (the
    root has none), ``n_convs`` its members, ``n_leaves`` the childless nodes of its
    subtree and ``saved_tokens`` the UTF-8 bytes that a cache of shared prefixes
    saves there. ``ends_sha256`` digests the members that end at the node.

    A conversation's path, 24 bytes a turn, is held by one task.
    """
    ordered = materialize(paths(turns, conversations), "conversation-paths")
    records = materialize(ordered.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                          .mapInArrow(_records, RECORD_SQL), "trie-ranges")
    merged = materialize(_merged(records), "trie-tops")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    closed = records.where("kind = 'closed'").withColumnRenamed("ends", "ends_sha256")
    below_tops = closed.where("parent_key is not null").join(parents, "parent_key")
    tops = merged.join(parents, "parent_key", "left")
    found = [side.withColumn("parent_conv_id", F.col("merged_parent")).select(*NODE) for side in (below_tops, tops)]
    return closed.where("parent_key is null").select(*NODE).unionByName(found[0]).unionByName(found[1])
