"""File-drop streams with exactly-once processing per file name.

Raw drops land as Parquet line tables ``(file_name, line_no, line)``.  A drop
is a folder that is moved into place whole; it holds every line of the raw
files it carries, in any number of part files.  The stream announces part
files, and the first one that names a raw file brings in all of its lines, read
from the drop's folder, however the parts fall into batches.  A ledger table records
each processed file name with the batch that processed it.  A batch handles
only names missing from the ledger, writes its outputs keyed by file name in
a new run folder (readers take each file's newest run, so a replayed batch
supersedes its earlier attempt) and records the names last.  A later drop
that reuses a processed name is ignored; a restart resumes from the stream
checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftwood.operators.joins import broadcast_if_small
from driftwood.session import materialize
from driftwood.sources.sinks import path_exists

LINES_SCHEMA = "file_name string, line_no long, line string"


def read_drops(spark: SparkSession, landing: str, schema: str = LINES_SCHEMA,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of drop rows with the path of the drop each row came from.

    Drops may land as files or as folders of files anywhere below
    ``landing``.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing).withColumn("drop_path", F.col("_metadata.file_path"))


def ledger_names(spark: SparkSession, ledger: str) -> DataFrame:
    if path_exists(spark, ledger):
        return spark.read.parquet(ledger).select("file_name")
    return spark.createDataFrame([], "file_name string")


def unprocessed(batch: DataFrame, ledger: str) -> DataFrame:
    """All lines of the raw files that the batch announces and the ledger does
    not hold yet.

    If several drops carry a name, the lines of the first by folder count, so
    two drops that reuse a name never mix.
    """
    spark = batch.sparkSession
    folder = F.regexp_replace("drop_path", "/[^/]*$", "")
    first = batch.groupBy("file_name").agg(F.min(folder).alias("folder"))
    new = materialize(first.join(broadcast_if_small(ledger_names(spark, ledger)), "file_name", "left_anti"),
                      "new-drops")
    folders = [unquote(r["folder"]) for r in new.select("folder").distinct().collect()]
    lines = [f.name for f in batch.schema if f.name != "drop_path"]
    path, parts = F.col("_metadata.file_path"), []
    if folders:
        # Part files without new names are not read beyond the names.
        named = spark.read.schema("file_name string").parquet(*folders).select("file_name", path.alias("path"))
        parts = [unquote(r["path"]) for r in named.join(
            broadcast_if_small(new), "file_name", "left_semi").select("path").distinct().collect()]
    if not parts:
        return batch.limit(0).select(*lines)
    schema = batch.select(*lines).schema
    landed = spark.read.schema(schema).parquet(*parts).withColumn("folder", F.regexp_replace(path, "/[^/]*$", ""))
    return landed.join(broadcast_if_small(new), ["file_name", "folder"], "left_semi").select(*lines)


def record(names: DataFrame, ledger: str, batch_id: int) -> None:
    """Append processed names to the ledger (the commit point of a batch)."""
    (names.select("file_name").distinct()
     .withColumn("batch_id", F.lit(batch_id).cast("long"))
     .withColumn("recorded_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(ledger))


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now through ``handler``, then stop.

    Progress lives in ``checkpoint``: the next run starts after the last
    committed batch.
    """
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
