"""Token files for training: flat unsigned integers with 64-bit offsets.

Each partition of the documents, in key order, becomes three files:
``<name>.bin`` holds the token ids in a row, ``<name>.idx`` the start of each
document's ids (one more than documents, 64-bit) and ``<name>.key`` the keys
(64-bit). A small manifest gives each partition's base, the number of ids in
the partitions before it, so a document's place in the whole corpus is its
base plus its offset. Local files are memory-mapped; others are read through
their file system.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.frames import by_bytes, text_or_empty
from driftwood.llm.tokens import encoder
from driftwood.session import materialize, work_dir
from driftwood.sources.sinks import file_system, local_path

MANIFEST = "name string, part int, n_docs long, n_tokens long, width int"
# Stands for a null key in a key file.
NO_KEY = np.iinfo(np.int64).min


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id",
                      text: str = "text", parts: int | None = None) -> DataFrame:
    """Encode every text, append the end id 0 and write the files below
    ``folder``; returns the manifest: ``name``, ``part``, ``n_docs``,
    ``n_tokens``, ``width`` (bytes of an id) and ``base``.

    Documents lie in ascending order of their key, null keys first, rows of
    one key in the order of their texts. A null text counts as empty. A task
    that runs twice writes files of its own each time, and the manifest names
    those of the attempt that counts. ``parts`` sets the number of partitions.
    """

    def write(batches):
        encode = encoder(tokenizer)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 else 4
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        keys, lengths, total = [], [], 0
        with files.open_output_stream(f"{root}/{name}.bin") as out:
            for batch in by_bytes(batches, "text"):
                ids, starts = encode.encode(batch.column("text"))
                out.write(ids.astype(f"<u{width}").tobytes())
                lengths.append(np.diff(starts))
                keys += [NO_KEY if k is None else k for k in batch.column("key").to_pylist()]
                total += len(ids)
        if not keys:
            files.delete_file(f"{root}/{name}.bin")
            return
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype("<i8")
        for kind, values in (("idx", offsets), ("key", np.array(keys, "<i8"))):
            with files.open_output_stream(f"{root}/{name}.{kind}") as out:
                out.write(values.tobytes())
        yield pa.RecordBatch.from_pydict({
            "name": [name], "part": pa.array([task.partitionId()], pa.int32()), "n_docs": [len(keys)],
            "n_tokens": [total], "width": pa.array([width], pa.int32())})

    rows = docs.select(F.col(key).cast("long").alias("key"), text_or_empty(text).alias("text"))
    ordered = rows.repartitionByRange(*[parts] * bool(parts), "key", "text").sortWithinPartitions("key", "text")
    manifest = materialize(ordered.mapInArrow(write, MANIFEST), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def mapped(path: str, dtype: str) -> np.ndarray:
    """The integers of a file: memory-mapped if it is local, else read."""
    local = local_path(path)
    if local is not None:
        return np.memmap(local, dtype, "r")
    files, remote = file_system(path)
    with files.open_input_file(remote) as source:
        return np.frombuffer(source.read(), dtype)


def read_token_files(spark: SparkSession, folder: str, manifest: DataFrame,
                     key: str = "doc_id") -> DataFrame:
    """Per document, from the files: ``key``; ``start``, the ids of all
    documents before it; ``n_tokens`` with the end id; and ``ids_crc32``, the
    CRC-32 of its ids as little-endian unsigned 32-bit integers."""

    def read(frames):
        for frame in frames:
            for part in frame.itertuples():
                ids, offsets, keys = (mapped(f"{folder}/{part.name}.{kind}", dtype) for kind, dtype in (
                    ("bin", f"<u{part.width}"), ("idx", "<i8"), ("key", "<i8")))
                for a in range(0, len(keys), 10_000):
                    own, at = keys[a:a + 10_000], offsets[a:a + 10_001]
                    sums = [zlib.crc32(ids[i:j].astype("<u4")) for i, j in zip(at, at[1:])]
                    yield pd.DataFrame({"key": pd.array(own, "Int64"), "start": part.base + at[:-1],
                                        "n_tokens": np.diff(at), "ids_crc32": sums})

    parts = manifest.repartition(max(1, manifest.count()), "part")
    out = parts.mapInPandas(read, "key long, start long, n_tokens long, ids_crc32 long")
    return out.withColumn("key", F.when(F.col("key") != int(NO_KEY), F.col("key"))).withColumnRenamed("key", key)


def new_folder(spark: SparkSession) -> str:
    """A fresh shared folder for token files."""
    return work_dir(spark, "token-files")
