"""Hourly PM2.5 readings: parse raw drops, clean them, band them and load them.

Raw files arrive as line tables (``file_name, line_no, line``).  Cleaning keeps
rows whose date is a real ``yyyy-M-d`` date, adds date parts and the PM2.5
band, and sends everything it cannot clean to a rejects table with a reason,
so one bad file or row never fails a run.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.functions.dates import date_parts, parse_strict_date
from driftwood.functions.numbers import number, whole_long
from driftwood.functions.readings import pm25_category
from driftwood.operators.joins import broadcast_if_small, release_measured
from driftwood.plans import feature_store
from driftwood.session import ensure_checkpoint_root, materialize
from driftwood.sources import csv_lines, sinks
from driftwood.sources.files import (
    STAGED_PREFIX, csv_name, list_staged, list_staged_files, pending_against, pending_files)

# Columns of a readings file, in the order staged output uses; files may hold
# any subset in any order.
READING_COLUMNS = [
    "station_id", "name_th", "name_en", "area_th", "area_en", "station_type",
    "lat", "long", "date", "time", "pm25_color_id", "pm25_aqi", "pm25_value",
    "remark",
]

CLEAN_COLUMNS = ["source_file", "line_no", "station_id", "date", "year", "month",
                 "day", "pm25_color_id", "pm25_category"]
CLEAN_SCHEMA = ("source_file string, line_no long, station_id string, date date, year long, "
                "month long, day long, pm25_color_id string, pm25_category string")

# Reject reasons, in the order they are tested.
NO_DATE_COLUMN = "no_date_column"
TOO_MANY_FIELDS = "too_many_fields"
BAD_DATE = "bad_date"
BAD_COLOR_ID = "bad_color_id"


def csv_lines_only(lines: DataFrame) -> DataFrame:
    """Lines of files whose name ends in '.csv' (case-sensitive)."""
    return lines.where(csv_name(F.col("file_name")))


def read_csv_lenient(lines: DataFrame) -> DataFrame:
    """One row per kept data line and header position: ``file_name, line_no,
    column_name, value`` with missing tokens as NULL."""
    return csv_lines.cells_long(csv_lines.kept_lines(csv_lines.parsed_lines(lines)))


def union_by_header(lines: DataFrame, columns: list[str] = READING_COLUMNS) -> DataFrame:
    """Stack files with different header layouts, aligning cells by name as text."""
    return csv_lines.cells_wide(csv_lines.kept_lines(csv_lines.parsed_lines(lines)), columns)


def parse_reading_dates(lines: DataFrame) -> DataFrame:
    """Rows with a valid strict date: ``file_name, line_no, date_text, date``."""
    wide = union_by_header(lines, ["date"])
    return (wide.select("file_name", "line_no", F.col("date").alias("date_text"),
                        parse_strict_date(F.col("date")).alias("date"))
            .where(F.col("date").isNotNull()))


def classified_lines(lines: DataFrame, files: DataFrame | None = None,
                     headers: DataFrame | None = None) -> DataFrame:
    """Every non-blank data line of every '.csv' file with its cells and the
    first reject reason that applies (NULL for a clean line)."""
    parsed = csv_lines.parsed_lines(csv_lines_only(lines), files, headers).where(~F.col("blank"))
    cells = [csv_lines.cell(c).alias(c) for c in READING_COLUMNS]
    df = parsed.select("file_name", "line_no", "too_long",
                       csv_lines.has_column("date").alias("has_date"),
                       csv_lines.has_column("pm25_color_id").alias("has_color"),
                       *cells)
    date = parse_strict_date(F.col("date"))
    color_num = number(F.col("pm25_color_id"))
    reason = (F.when(~F.col("has_date"), F.lit(NO_DATE_COLUMN))
              .when(F.col("too_long"), F.lit(TOO_MANY_FIELDS))
              .when(date.isNull(), F.lit(BAD_DATE))
              .when(F.col("pm25_color_id").isNotNull() & color_num.isNull(), F.lit(BAD_COLOR_ID)))
    category = F.when(F.col("has_color"), pm25_category(color_num))
    return (df.withColumn("date", date)
            .withColumn("reason", reason)
            .withColumn("pm25_category", category))


def clean_rows(classified: DataFrame) -> DataFrame:
    """Clean rows among classified lines, with every reading column."""
    return (classified.where(F.col("reason").isNull())
            .select(F.col("file_name").alias("source_file"), "line_no",
                    *[c for c in READING_COLUMNS],
                    *date_parts(F.col("date")), "pm25_category"))


def clean_readings_full(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Clean rows with every reading column (text cells, parsed date, date
    parts and band); ``source_file`` is the raw file name."""
    return clean_rows(classified_lines(lines, files))


def clean_readings(lines: DataFrame, file_listing: DataFrame | None = None) -> DataFrame:
    """Clean the pending raw files: those without a staged counterpart in
    ``file_listing``.  With no listing every '.csv' file is cleaned."""
    files = None
    if file_listing is not None:
        names = csv_lines_only(lines).select("file_name").distinct()
        files = pending_files(names, file_listing)
    return clean_readings_full(lines, files).select(*CLEAN_COLUMNS)


def split_rejects(lines: DataFrame) -> DataFrame:
    """One row per rejected file or data line: ``file_name, line_no, reason``.

    A file without a date column is one row with NULL ``line_no``; its lines
    are not listed.  Blank lines are not rejects.
    """
    headers = csv_lines.checked_headers(csv_lines_only(lines))
    dated = headers.where(F.array_contains("header", "date"))
    rows = (classified_lines(lines, headers=dated)
            .where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason"))
    files = (headers.where(~F.array_contains("header", "date"))
             .select("file_name", F.lit(None).cast("long").alias("line_no"),
                     F.lit(NO_DATE_COLUMN).alias("reason")))
    return rows.unionByName(files)


def staged_rows(lines: DataFrame) -> DataFrame:
    """Clean rows of every '.csv' file, keyed by their staged file name."""
    clean = clean_readings_full(lines)
    return clean.withColumn("source_file", F.concat(F.lit(STAGED_PREFIX), "source_file"))


def new_staged_files(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Raw '.csv' file names whose staged name is not among the ``source_file``
    values of ``loaded`` (one row per file, broadcast behind a size check)."""
    done = broadcast_if_small(loaded.select("source_file").distinct())
    names = (csv_lines_only(lines).select("file_name").distinct()
             .withColumn("source_file", F.concat(F.lit(STAGED_PREFIX), "file_name")))
    return names.join(done, "source_file", "left_anti").select("file_name")


def staged_rows_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Clean rows of the listed raw files, keyed by their staged file name."""
    clean = clean_readings_full(lines, files)
    return clean.withColumn("source_file", F.concat(F.lit(STAGED_PREFIX), "source_file"))


def rows_to_load(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Staged rows of files the warehouse table has not loaded yet.

    A staged file counts as loaded when any warehouse row carries its
    ``source_file``.  The test runs on file names first, so files already
    loaded are never parsed.
    """
    return staged_rows_of(lines, new_staged_files(lines, warehouse))


def load_readings(lines: DataFrame, warehouse: DataFrame) -> DataFrame:
    """The rows a load run appends: clean rows of staged files not yet loaded."""
    return rows_to_load(lines, warehouse).select(*CLEAN_COLUMNS)


def reject_rows(classified: DataFrame) -> DataFrame:
    """Quarantine rows from classified lines: one per rejected line, and one
    (``line_no`` NULL) per file without a date column."""
    lines = (classified.where(F.col("reason").isNotNull() & (F.col("reason") != NO_DATE_COLUMN))
             .select("file_name", "line_no", "reason"))
    files = (classified.where(F.col("reason") == NO_DATE_COLUMN).select("file_name").distinct()
             .select("file_name", F.lit(None).cast("long").alias("line_no"),
                     F.lit(NO_DATE_COLUMN).alias("reason")))
    return lines.unionByName(files)


def clean_readings_job(lines: DataFrame, staged_root: str, rejects_root: str,
                       staged: DataFrame | None = None) -> DataFrame:
    """Clean every pending raw file, stage it and quarantine what fails.

    A file is pending when no staged output ``transformed_<name>`` exists,
    either under ``staged_root`` or among the ``staged`` names
    (``file_name`` column) the caller knows of, and no quarantine record
    under ``rejects_root`` names it (a file with no clean rows, such as one
    without a date column, is done once its rejects are recorded).  Each pending file is parsed
    once: the classified lines are checkpointed to the session's shared
    checkpoint folder, then the clean rows are staged as one headed CSV per
    input file and the rejects written.  A rerun finds nothing pending and
    writes nothing.  Returns the clean rows of this run.
    """
    spark = lines.sparkSession
    ensure_checkpoint_root(spark)
    quarantined = sinks.latest_runs(spark, rejects_root, "file_name").select(
        F.concat(F.lit(STAGED_PREFIX), "file_name").alias("file_name"))
    done = list_staged(spark, staged_root).unionByName(quarantined)
    if staged is not None:
        done = done.unionByName(staged.select("file_name"))
    names = csv_lines_only(lines).select("file_name").distinct()
    files = pending_against(names, done).persist(StorageLevel.MEMORY_AND_DISK)
    if files.isEmpty():
        files.unpersist()
        return spark.createDataFrame([], CLEAN_SCHEMA)
    classified = materialize(classified_lines(lines, files), "classified_readings")
    files.unpersist()
    clean = clean_rows(classified)
    sinks.write_staged_csv(clean, staged_root)
    sinks.write_quarantine(reject_rows(classified), rejects_root)
    release_measured()
    return clean.select(*CLEAN_COLUMNS)


WAREHOUSE_SCHEMA = ("reading_id long, source_file string, station_id string, name_th string, "
                    "name_en string, area_th string, area_en string, station_type string, "
                    "lat double, long double, date date, time string, pm25_color_id long, "
                    "pm25_aqi long, pm25_value double, loaded_at timestamp")
WAREHOUSE_TYPES = [("lat", "double"), ("long", "double"), ("pm25_color_id", "long"),
                   ("pm25_aqi", "long"), ("pm25_value", "double")]


def warehouse_rows(staged: DataFrame) -> DataFrame:
    """Staged rows conformed to the warehouse schema.

    ``reading_id`` is a 64-bit hash of (staged file, line number), so a row
    keeps its id however often a run is retried; numeric cells take their
    declared types (whole-valued decimals such as '4.0' count as integers,
    unreadable text becomes NULL) and ``loaded_at`` stamps the run.
    """
    typed = {c: (whole_long(F.col(c)) if t == "long" else F.col(c).try_cast(t)).alias(c)
             for c, t in WAREHOUSE_TYPES}
    return staged.select(
        F.xxhash64("source_file", "line_no").alias("reading_id"), "source_file", "station_id",
        "name_th", "name_en", "area_th", "area_en", "station_type", typed["lat"],
        typed["long"], "date", "time", typed["pm25_color_id"], typed["pm25_aqi"],
        typed["pm25_value"], F.current_timestamp().alias("loaded_at"))


def load_readings_job(lines: DataFrame, warehouse_path: str) -> DataFrame:
    """Append the staged rows of files the warehouse has not loaded, in the
    warehouse schema, and return them.

    Each file loads once: new files are found by name before anything is
    parsed, and a run that brings no rows writes nothing at all, so a second
    run neither appends rows nor touches the table.
    """
    spark = lines.sparkSession
    if sinks.path_exists(spark, warehouse_path):
        loaded = spark.read.parquet(warehouse_path).select("source_file")
    else:
        loaded = spark.createDataFrame([], "source_file string")
    rows = warehouse_rows(staged_rows_of(lines, new_staged_files(lines, loaded)))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    if rows.isEmpty():
        rows.unpersist()
        return spark.createDataFrame([], WAREHOUSE_SCHEMA)
    appended = sinks.append_rows(rows, warehouse_path)
    rows.unpersist()
    release_measured()
    return appended


def publish_staged(spark, staged_root: str, target_root: str) -> DataFrame:
    """Copy every staged file to the one object ``<target_root>/data/<staged
    name>``, replacing it whole if it exists; returns the copy manifest.

    Only the file listing passes through the driver; the bytes are copied by
    the executors.
    """
    files = list_staged_files(spark, staged_root)
    parts = files.groupBy("file_name").agg(F.sort_array(F.collect_list("path")).alias("sources"))
    return sinks.join_files(parts.select(
        "sources", F.concat(F.lit(f"{target_root.rstrip('/')}/data/"), F.col("file_name")).alias("target")))


def load_and_refresh_job(lines: DataFrame, warehouse_path: str, store_root: str, end,
                         staged_root: str | None = None,
                         publish_root: str | None = None) -> DataFrame:
    """The load run: publish the staged files (when both folders are given),
    append the files not loaded yet to the warehouse, register the
    ``pm25_features`` view over it and bring the station snapshot forward to
    ``end``.  Returns the new snapshot."""
    spark = lines.sparkSession
    if staged_root and publish_root:
        failed = publish_staged(spark, staged_root, publish_root).where(
            F.col("status") != "copied")
        if not failed.isEmpty():
            raise RuntimeError(f"publishing failed for {failed.count()} files")
    load_readings_job(lines, warehouse_path)
    if sinks.path_exists(spark, warehouse_path):
        warehouse = spark.read.parquet(warehouse_path)
    else:  # no file has been loaded yet
        warehouse = spark.createDataFrame([], WAREHOUSE_SCHEMA)
    feature_store.register_feature_view(spark, warehouse)
    return feature_store.materialize_job(warehouse, store_root, end)


def partitioned_readings(readings: DataFrame) -> DataFrame:
    """Warehouse readings with ``year`` and ``month`` partition columns."""
    return readings.select("*", F.year("date").cast("long").alias("year"),
                           F.month("date").cast("long").alias("month"))


def write_partitioned_readings(readings: DataFrame, path: str) -> DataFrame:
    """Write the warehouse as a new version of a table partitioned by year and
    month and report each written partition's row count (read from what was
    written)."""
    written = sinks.write_partitioned(partitioned_readings(readings), path, ["year", "month"],
                                      order=["station_id", "reading_id"])
    return (written.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.col("year").cast("long"), F.col("month").cast("long"), "n_rows"))


def pm25_band(readings: DataFrame, null_label: str = "Very High") -> DataFrame:
    """Band of every warehouse reading: ``reading_id, pm25_category``."""
    return readings.select("reading_id",
                           pm25_category(F.col("pm25_color_id"), null_label).alias("pm25_category"))


def reading_date_parts(readings: DataFrame) -> DataFrame:
    """Year, month and day numbers of every warehouse reading."""
    return readings.select("reading_id", *date_parts(F.col("date")))


def daily_band_counts(readings: DataFrame) -> DataFrame:
    """Readings per day and PM2.5 band, repeated loads included.

    The aggregate is partial on the map side, so each task ships at most one
    row per (day, band) it saw: shuffle volume is bounded by days x bands.
    """
    return (readings.where(F.col("date").isNotNull())
            .groupBy("date", pm25_category(F.col("pm25_color_id")).alias("pm25_category"))
            .agg(F.count(F.lit(1)).alias("n_readings")))


DAILY_BAND_COUNTS_SQL = """
SELECT date,
       CASE WHEN pm25_color_id IS NULL THEN 'Very High'
            WHEN pm25_color_id < 2 THEN 'Very Low'
            WHEN pm25_color_id < 3 THEN 'Moderate'
            WHEN pm25_color_id < 4 THEN 'High'
            ELSE 'Very High' END AS pm25_category,
       count(*) AS n_readings
FROM station_readings
WHERE date IS NOT NULL
GROUP BY 1, 2
"""

PM25_BAND_SQL = """
SELECT reading_id,
       CASE WHEN pm25_color_id IS NULL THEN 'Very High'
            WHEN pm25_color_id < 2 THEN 'Very Low'
            WHEN pm25_color_id < 3 THEN 'Moderate'
            WHEN pm25_color_id < 4 THEN 'High'
            ELSE 'Very High' END AS pm25_category
FROM station_readings
"""

READING_DATE_PARTS_SQL = """
SELECT reading_id,
       CAST(year(date) AS BIGINT) AS year,
       CAST(month(date) AS BIGINT) AS month,
       CAST(day(date) AS BIGINT) AS day
FROM station_readings
"""

READINGS_PARTITIONS_SQL = """
SELECT CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
       count(*) AS n_rows
FROM station_readings GROUP BY 1, 2
"""
