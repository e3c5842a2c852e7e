"""Writers: staged CSV drops, quarantine tables, partitioned warehouse tables and
byte-identical file copies.

Every writer only adds: nothing already stored is deleted or rewritten, so a
path handed in by a caller never loses data, and every writer is safe under
task and job retries.

* Per-file outputs (staged CSVs, quarantine rows, stream rows) go to a new
  folder ``run=<id>/<file column>=<name>/`` for each run; a file written again
  by a later run supersedes the earlier output, and readers take each file's
  newest run.
* Table replacements are new folders ``version=<id>/``; the newest version
  whose write completed (Spark's ``_SUCCESS`` marker, written last) is
  current.

Run and version ids are zero-padded clock readings plus a random suffix, so
they sort in creation order.
"""

from __future__ import annotations

import time
import uuid

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.joins import broadcast_if_small
from driftwood.session import materialize

# CSV options for staged files: RFC 4180 quoting (a quote inside a quoted
# field is doubled), text kept exactly as it is (no trimming), a header row.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "false"}

STAGED_NAME = "staged_name"
RUN = "run"


def new_run_id() -> str:
    """A sortable id for one run: nanosecond clock, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop-compatible) file system."""
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def write_by_file(df: DataFrame, root: str, file_col: str, fmt: str = "parquet",
                  options: dict | None = None) -> str:
    """Write ``df`` below ``root`` in a new run folder with one folder per
    value of ``file_col``; returns the run id.

    Rows are range-partitioned on ``(file_col, line_no)`` when a line number
    is present: a file holding a third of all rows is split over several
    consecutive tasks, while small files share a task, so neither skew nor
    small-file explosion follows from the file sizes.
    """
    run = new_run_id()
    order = [file_col, "line_no"] if "line_no" in df.columns else [file_col]
    writer = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .write.mode("errorifexists").partitionBy(file_col))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.format(fmt).save(f"{root.rstrip('/')}/{RUN}={run}")
    return run


def file_runs(spark: SparkSession, root: str, file_col: str) -> DataFrame:
    """Every data file below a per-file output root: ``file_col``, ``run`` and
    ``path``.  Only the file listing is read, never file contents."""
    nothing = spark.createDataFrame([], f"{file_col} string, {RUN} string, path string")
    if not path_exists(spark, root):
        return nothing
    listed = spark.read.format("binaryFile").load(root)
    if file_col not in listed.columns:  # runs without a row
        return nothing
    return listed.select(F.col(file_col).cast("string").alias(file_col),
                         F.col(RUN).cast("string").alias(RUN), "path")


def latest_runs(spark: SparkSession, root: str, file_col: str) -> DataFrame:
    """The newest run of each file name below ``root``: ``file_col, run``."""
    return (file_runs(spark, root, file_col).groupBy(file_col)
            .agg(F.max(RUN).alias(RUN)))


def read_by_file(spark: SparkSession, root: str, file_col: str, fmt: str = "parquet",
                 options: dict | None = None, schema: str | None = None) -> DataFrame:
    """Current rows of a per-file output: each file's rows from its newest run.

    The newest runs come from the file listing and select partitions, so
    superseded runs are pruned rather than read.
    """
    if not path_exists(spark, root):
        if schema is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema)
    reader = spark.read.options(**(options or {}))
    if schema:
        reader = reader.schema(f"{schema}, {file_col} string, {RUN} string")
    rows = reader.format(fmt).load(root)
    rows = (rows.withColumn(file_col, F.col(file_col).cast("string"))
            .withColumn(RUN, F.col(RUN).cast("string")))
    current = broadcast_if_small(latest_runs(spark, root, file_col))
    return rows.join(current, [file_col, RUN], "left_semi").drop(RUN)


def write_version_path(df: DataFrame, root: str, partition_by: list[str] | None = None,
                       fmt: str = "parquet", max_records_per_file: int | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns the
    version's folder.  Earlier versions stay as they are."""
    path = f"{root.rstrip('/')}/version={new_run_id()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.format(fmt).save(path)
    return path


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet", max_records_per_file: int | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root`` and return it
    read back.  Earlier versions stay as they are."""
    path = write_version_path(df, root, partition_by, fmt, max_records_per_file)
    return df.sparkSession.read.format(fmt).load(path)


def current_version_path(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    """Folder of the newest complete version below ``root`` (one whose
    ``marker`` exists), or None."""
    if not path_exists(spark, root):
        return None
    fs, hpath = _hadoop_fs(spark, root)
    jvm = spark.sparkContext._jvm
    done = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
                done.append(name)
    return f"{root.rstrip('/')}/{max(done)}" if done else None


def read_current(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The current version of a versioned table (empty with ``schema`` when
    there is none yet)."""
    path = current_version_path(spark, root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(root)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def write_staged_csv(clean: DataFrame, staged_root: str, source_col: str = "source_file",
                     prefix: str = "transformed_", compression: str | None = None) -> DataFrame:
    """Stage clean rows as one headed CSV folder per input file, named
    ``<prefix><source file>``; returns ``source_file, staged_name, n_rows``.

    Only the staged files of this run's input files are replaced.
    ``compression`` (for example ``gzip``) compresses the staged files.
    """
    staged = clean.withColumn(STAGED_NAME, F.concat(F.lit(prefix), F.col(source_col)))
    options = dict(CSV_WRITE_OPTIONS)
    if compression:
        options["compression"] = compression
    write_by_file(staged, staged_root, STAGED_NAME, "csv", options)
    return (staged.groupBy(source_col, STAGED_NAME)
            .agg(F.count(F.lit(1)).alias("n_rows")))


def read_staged_csv(spark: SparkSession, staged_root: str, schema: str | None = None) -> DataFrame:
    """Read the current staged CSVs back: one row per staged row plus
    ``staged_name`` (each staged file from its newest run)."""
    return read_by_file(spark, staged_root, STAGED_NAME, "csv", CSV_READ_OPTIONS, schema)


def read_csv_strict(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Re-read staged CSV files with inferred column types, strictly.

    Any malformed line fails the read instead of being dropped or padded,
    and every file's header must name the same columns as the inferred
    schema (a file with reordered or renamed columns fails rather than being
    bound by position).  Gzip files (``.gz``) are read transparently.  Types
    are inferred in one extra pass over all files; ``file_path`` names each
    row's file.
    """
    return (spark.read.options(**CSV_READ_OPTIONS)
            .option("inferSchema", "true")
            .option("mode", "FAILFAST")
            .option("enforceSchema", "false")
            .csv(paths)
            .withColumn("file_path", F.col("_metadata.file_path")))


def inferred_types(rows: DataFrame, file_col: str) -> DataFrame:
    """Type of every column in every file, inferred from its text cells:
    ``file_col, column_name, type``.

    A column is ``bigint`` when all its non-NULL cells read as whole numbers,
    else ``double`` when all read as numbers, else ``timestamp`` when all read
    as timestamps, else ``string`` (also for a column with no values).  All
    files are inferred in one partial aggregate: no job per file.
    """
    cols = [c for c in rows.columns if c != file_col]
    aggs = []
    for c in cols:
        text = F.col(c).cast("string")
        present = text.isNotNull()
        for kind in ("long", "double", "timestamp"):
            ok = ~present | text.try_cast(kind).isNotNull()
            aggs.append(F.bool_and(ok).alias(f"{c}__{kind}"))
        aggs.append(F.count(text).alias(f"{c}__n"))
    wide = rows.groupBy(file_col).agg(*aggs)

    def kind(c):
        some = F.col(f"{c}__n") > 0
        return (F.when(some & F.col(f"{c}__long"), F.lit("bigint"))
                .when(some & F.col(f"{c}__double"), F.lit("double"))
                .when(some & F.col(f"{c}__timestamp"), F.lit("timestamp"))
                .otherwise(F.lit("string")))

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), kind(c).alias("type"))
                      for c in cols])
    return wide.select(file_col, F.inline(pairs))


def staged_column_types(spark: SparkSession, staged_root: str) -> DataFrame:
    """Per staged file, the type of each column inferred from that file alone."""
    rows = (spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", "false")
            .csv(staged_root))
    rows = rows.drop(RUN) if RUN in rows.columns else rows
    return inferred_types(rows, STAGED_NAME)


def write_quarantine(rejects: DataFrame, root: str, file_col: str = "file_name") -> str:
    """Write reject rows as Parquet in a new run folder, one folder per source
    file; a file's newest run holds its current rejects."""
    return write_by_file(rejects, root, file_col)


def read_quarantine(spark: SparkSession, root: str, file_col: str = "file_name") -> DataFrame:
    """Current reject rows: each source file's rows from its newest run."""
    return read_by_file(spark, root, file_col)


def write_partitioned(df: DataFrame, root: str, partition_cols: list[str],
                      order: list[str] | None = None,
                      max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write ``df`` as a new version of the table at ``root`` partitioned by
    ``partition_cols``; returns the version read back.

    A range shuffle on the partition columns (then ``order``) balances the
    tasks: a large partition spreads over several tasks and each task writes
    one or two partitions, instead of one task per partition or every task
    writing a small file into every partition.
    """
    keys = partition_cols + (order or [])
    return write_version(df.repartitionByRange(*keys), root, partition_cols,
                         max_records_per_file=max_records_per_file)


def loaded_files(table: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Distinct file names already present in a table (one row per file)."""
    return table.select(file_col).distinct()


def append_new_files(rows: DataFrame, table_path: str, file_col: str = "source_file") -> DataFrame:
    """Append the rows of files the table at ``table_path`` has not loaded yet.

    A file counts as loaded when any table row carries its name, so a second
    run with the same input appends nothing.  The loaded-file set has one row
    per file and is broadcast only behind a size check.  Returns the rows
    this call appended, read back from what was written.
    """
    spark = rows.sparkSession
    new = rows
    if path_exists(spark, table_path):
        done = broadcast_if_small(loaded_files(spark.read.parquet(table_path), file_col))
        new = rows.join(done, file_col, "left_anti")
    return append_rows(new, table_path)


def append_rows(rows: DataFrame, table_path: str) -> DataFrame:
    """Append ``rows`` to the table at ``table_path`` and return exactly the
    rows this call wrote.

    The rows are computed once into the shared work folder and appended from
    there, so the table gets no extra column, is not read back, and stays as
    it was if computing them fails.
    """
    ready = materialize(rows, "append")
    ready.write.mode("append").parquet(table_path)
    return ready


# --- byte-identical copies ------------------------------------------------------

def local_path(uri: str) -> str | None:
    """The local path of a ``file:`` URI or a plain path; None for other schemes."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return None if "://" in uri else uri


def file_system(uri: str):
    """``(pyarrow file system, path)`` for a path or URI on any supported store."""
    local = local_path(uri)
    if local is not None:
        return pafs.LocalFileSystem(), local
    return pafs.FileSystem.from_uri(uri)


COPY_SCHEMA = "source string, target string, size_bytes long, status string"


def _copy_batches(batches):
    """Copy each row's ``sources`` into one ``target``, on the executor that holds
    the row. Sources after the first leave out their header line.

    The bytes stream from file system to file system in chunks and never
    pass through the Spark driver.  The copy lands under a temporary name and
    is moved over the target last, so a retried task never leaves a partial
    object behind.
    """
    for pdf in batches:
        out = []
        for sources, dst in zip(pdf["sources"], pdf["target"]):
            src = sources[0]
            try:
                dfs, dpath = file_system(dst)
                parent = dpath.rsplit("/", 1)[0]
                dfs.create_dir(parent, recursive=True)
                tmp = f"{parent}/.{dpath.rsplit('/', 1)[-1]}.{uuid.uuid4().hex}.tmp"
                size = 0
                with dfs.open_output_stream(tmp, compression=None) as fout:
                    for number, part in enumerate(sources):
                        sfs, spath = file_system(part)
                        with sfs.open_input_stream(spath, compression=None) as fin:
                            chunk = fin.read(8 << 20)
                            if number:
                                chunk = chunk.partition(b"\n")[2] or fin.read(8 << 20)
                            while chunk:
                                fout.write(chunk)
                                size += len(chunk)
                                chunk = fin.read(8 << 20)
                dfs.move(tmp, dpath)
                out.append((src, dst, size, "copied"))
            except (OSError, ValueError) as exc:
                out.append((src, dst, None, f"failed: {type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=["source", "target", "size_bytes", "status"])


def copy_files(pairs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Copy files listed as ``source, target`` rows, replacing targets of the
    same name; returns one manifest row per file with its copied size.

    The list is spread over ``tasks`` tasks (default: the session's shuffle
    partition count), so large sets copy in parallel.
    """
    return join_files(pairs.select(F.array("source").alias("sources"), "target"), tasks)


def join_files(pairs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Write the CSV files in each row's ``sources`` as one file ``target`` with
    one header, replacing a target of the same name; returns a manifest row per
    target, which names its first source."""
    n = tasks or int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (pairs.select("sources", "target").repartition(n, "target")
            .mapInPandas(_copy_batches, COPY_SCHEMA))
