"""File-set bookkeeping over a listing table ``(path, folder, file_name, ...)``.

Progress is tracked by file name: a raw file counts as cleaned when its staged
counterpart ``transformed_<name>`` exists, and as published or loaded once its
staged name is in the target.  All tests are joins over small per-file tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.joins import broadcast_if_small
from driftwood.sources import sinks

STAGED_PREFIX = "transformed_"
PUBLISH_PREFIX = "data/"
LANDING = "landing"
STAGED = "transformed"


def csv_name(name: Column) -> Column:
    """True for names ending in '.csv', case-sensitive ('a.CSV' is not)."""
    return name.endswith(".csv")


def staged_name(name: Column, prefix: str = STAGED_PREFIX) -> Column:
    """Staged file name of a raw file name."""
    return F.concat(F.lit(prefix), name)


def list_csv_files(listing: DataFrame, folder: str = LANDING) -> DataFrame:
    """CSV files directly in ``folder``: ``file_name, path``."""
    return (listing.where((F.col("folder") == folder) & csv_name(F.col("file_name")))
            .select("file_name", "path"))


def list_folder(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """List one folder of a file system without recursion: ``file_name, path,
    size_bytes, modified_at``.  Only metadata is read, never file bodies."""
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "false")
             .load(folder)
             .select("path", "length", "modificationTime"))
    return files.select(F.substring_index("path", "/", -1).alias("file_name"), "path",
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at"))


def staged_names(listing: DataFrame) -> DataFrame:
    """Staged and published names of each raw CSV file."""
    raw = list_csv_files(listing).select("file_name")
    return raw.select("file_name",
                      staged_name(F.col("file_name")).alias("staged_name"),
                      F.concat(F.lit(PUBLISH_PREFIX), staged_name(F.col("file_name")))
                      .alias("object_name"))


def pending_files(raw: DataFrame, listing: DataFrame) -> DataFrame:
    """Raw file names without a staged counterpart in the listing."""
    staged = (listing.where(F.col("folder") == STAGED)
              .select(F.col("file_name").alias("staged_name")).distinct())
    raw = raw.select("file_name").withColumn("staged_name", staged_name(F.col("file_name")))
    return (raw.join(broadcast_if_small(staged), "staged_name", "left_anti")
            .select("file_name"))


def pending_against(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Raw file names (``file_name``) whose staged name is not among the
    ``file_name`` values of ``staged``."""
    done = staged.select(F.col("file_name").alias("staged_name")).distinct()
    raw = raw.select("file_name").withColumn("staged_name", staged_name(F.col("file_name")))
    return (raw.join(broadcast_if_small(done), "staged_name", "left_anti")
            .select("file_name"))


def list_staged(spark: SparkSession, staged_root: str) -> DataFrame:
    """Staged file names present under ``staged_root`` (``file_name``).

    Only the file listing is read, never file contents.  An absent root
    lists nothing.
    """
    return sinks.latest_runs(spark, staged_root, sinks.STAGED_NAME).select(
        F.col(sinks.STAGED_NAME).alias("file_name"))


def list_staged_files(spark: SparkSession, staged_root: str) -> DataFrame:
    """Every data file of the current staged files: ``file_name`` (the staged
    name), ``part`` (the data file's own name) and ``path``.

    The listing is Spark's parallel file index; file bodies are not read.
    """
    files = sinks.file_runs(spark, staged_root, sinks.STAGED_NAME)
    current = sinks.latest_runs(spark, staged_root, sinks.STAGED_NAME)
    return (files.join(current, [sinks.STAGED_NAME, sinks.RUN], "left_semi")
            .select(F.col(sinks.STAGED_NAME).alias("file_name"),
                    F.substring_index("path", "/", -1).alias("part"), "path"))


def pending_raw_files(listing: DataFrame) -> DataFrame:
    """Raw CSV files in the landing folder that have not been cleaned yet."""
    return pending_files(list_csv_files(listing).select("file_name"), listing).distinct()


def ready_files(listing: DataFrame) -> DataFrame:
    """Staged names whose raw file still exists: ``file_name, raw_name``.

    Only existence is tested; whether a file was loaded is not considered.
    """
    raw = (listing.where(F.col("folder") == LANDING)
           .select(F.col("file_name").alias("raw_name")).distinct()
           .withColumn("file_name", staged_name(F.col("raw_name"))))
    staged = listing.where(F.col("folder") == STAGED).select("file_name").distinct()
    return staged.join(broadcast_if_small(raw), "file_name").select("file_name", "raw_name")


def has_work(listing: DataFrame) -> DataFrame:
    """One row: whether any staged CSV file exists, and how many."""
    staged_csv = listing.where((F.col("folder") == STAGED) & csv_name(F.col("file_name")))
    return staged_csv.agg(F.count(F.lit(1)).alias("n_files")) \
        .select((F.col("n_files") > 0).alias("has_work"), "n_files")


def run_has_work(listing: DataFrame) -> bool:
    """Driver-side gate: True when a load run has staged CSV files to process.

    Checking costs one small job; when it is False callers must write nothing,
    so an empty run never truncates a table.
    """
    staged_csv = listing.where((F.col("folder") == STAGED) & csv_name(F.col("file_name")))
    return not staged_csv.isEmpty()


def publish_plan(listing: DataFrame) -> DataFrame:
    """Objects a publish run writes: every staged CSV file under ``data/``."""
    staged = listing.where((F.col("folder") == STAGED) & csv_name(F.col("file_name")))
    return staged.select("file_name",
                         F.concat(F.lit(PUBLISH_PREFIX), F.col("file_name")).alias("object_name"),
                         "size_bytes")


LIST_CSV_FILES_SQL = """
SELECT file_name, path FROM file_listing
WHERE folder = 'landing' AND suffix(file_name, '.csv')
"""

PENDING_FILES_SQL = """
SELECT DISTINCT file_name FROM file_listing r
WHERE folder = 'landing' AND suffix(file_name, '.csv')
  AND NOT EXISTS (SELECT 1 FROM file_listing s
                  WHERE s.folder = 'transformed' AND s.file_name = 'transformed_' || r.file_name)
"""

STAGED_NAMES_SQL = """
SELECT file_name, 'transformed_' || file_name AS staged_name,
       'data/transformed_' || file_name AS object_name
FROM file_listing WHERE folder = 'landing' AND suffix(file_name, '.csv')
"""

HAS_WORK_SQL = """
SELECT count(*) > 0 AS has_work, count(*) AS n_files FROM file_listing
WHERE folder = 'transformed' AND suffix(file_name, '.csv')
"""

READY_FILES_SQL = """
SELECT DISTINCT s.file_name, r.file_name AS raw_name
FROM file_listing s JOIN file_listing r ON s.file_name = 'transformed_' || r.file_name
WHERE s.folder = 'transformed' AND r.folder = 'landing'
"""

PUBLISH_PLAN_SQL = """
SELECT file_name, 'data/' || file_name AS object_name, size_bytes FROM file_listing
WHERE folder = 'transformed' AND suffix(file_name, '.csv')
"""
