"""Reading quality: de-duplicated daily station means, repeated-load and
per-file cleaning reports.

The warehouse can hold one hourly reading several times (a file loaded again
under new ids, sometimes with different dirt).  A reading is identified by
station, date and hour of day; of its copies the latest loaded wins (then the
greater reading_id).  Sensor-error values (negative, such as -99) and NULLs
are not valid concentrations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.functions.dates import seconds_of_day
from driftwood.operators.latest import latest_per_key
from driftwood.plans import readings as readings_plan

READING_KEY = ["station_id", "date", "second_of_day"]


def keyed_readings(readings: DataFrame) -> DataFrame:
    """Readings that can be placed in time: station, date and a readable hour."""
    return (readings.where(F.col("station_id").isNotNull() & F.col("date").isNotNull())
            .withColumn("second_of_day", seconds_of_day(F.col("time")))
            .where(F.col("second_of_day").isNotNull()))


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per reading: the latest loaded copy (then the greater id).

    The choice is a partial aggregate, so a station holding a large share of
    the rows ships one row per reading key and task, never a whole group.
    """
    return latest_per_key(keyed_readings(readings), READING_KEY, ["loaded_at", "reading_id"],
                          ["reading_id", "loaded_at", "pm25_value", "pm25_color_id"])


def station_daily_means(readings: DataFrame) -> DataFrame:
    """Per station and day: readings after de-duplication, valid values among
    them, and the mean and maximum valid PM2.5 concentration."""
    valid = F.col("pm25_value").isNotNull() & (F.col("pm25_value") >= 0)
    value = F.when(valid, F.col("pm25_value"))
    return (distinct_readings(readings)
            .groupBy("station_id", "date")
            .agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count(value).alias("n_valid"),
                 F.avg(value).alias("mean_pm25"),
                 F.max(value).alias("max_pm25")))


def duplicate_loads(readings: DataFrame) -> DataFrame:
    """Readings stored more than once: copies, load times, how many distinct
    concentrations the copies carry, and the copy that is kept."""
    keyed = keyed_readings(readings)
    groups = (keyed.groupBy(*READING_KEY)
              .agg(F.count(F.lit(1)).alias("n_copies"),
                   F.min("loaded_at").alias("first_loaded_at"),
                   F.max("loaded_at").alias("last_loaded_at"),
                   F.count_distinct("pm25_value").alias("n_values"),
                   F.max(F.struct("loaded_at", "reading_id")).alias("kept"))
              .where(F.col("n_copies") > 1))
    return groups.select("station_id", "date", "second_of_day", "n_copies", "first_loaded_at",
                         "last_loaded_at", "n_values",
                         F.col("kept.reading_id").alias("kept_reading_id"))


def file_quality_report(lines: DataFrame) -> DataFrame:
    """Per raw '.csv' readings file: data lines (after the header), blank
    lines, clean rows and rejected lines by reason; a file without a date
    column rejects all its non-blank lines."""
    csv = readings_plan.csv_lines_only(lines)
    reason = F.col("reason")
    nonblank = readings_plan.classified_lines(csv).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_nonblank"),
        F.count(F.when(reason.isNull(), 1)).alias("n_clean"),
        F.count(F.when(reason == readings_plan.TOO_MANY_FIELDS, 1)).alias("n_too_many_fields"),
        F.count(F.when(reason == readings_plan.BAD_DATE, 1)).alias("n_bad_date"),
        F.count(F.when(reason == readings_plan.BAD_COLOR_ID, 1)).alias("n_bad_color_id"),
        F.count(F.when(reason == readings_plan.NO_DATE_COLUMN, 1)).alias("n_no_date_column"))
    files = csv.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.count(F.lit(1)).alias("n_physical"))
    blank = (csv.join(files.select("file_name", "header_no"), "file_name")
             .where((F.col("line") == "") & (F.col("line_no") > F.col("header_no")))
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_blank")))
    zero = F.lit(0).cast("long")
    out = files.join(nonblank, "file_name", "left").join(blank, "file_name", "left")
    return out.select(
        "file_name",
        (F.coalesce("n_nonblank", zero) + F.coalesce("n_blank", zero)).alias("n_lines"),
        *[F.coalesce(F.col(c), zero).cast("long").alias(c) for c in
          ["n_blank", "n_clean", "n_too_many_fields", "n_bad_date", "n_bad_color_id",
           "n_no_date_column"]])


_KEYED_SQL = """
WITH k AS (
  SELECT *,
         CAST(split_part(time, ':', 1) AS BIGINT) * 3600
           + CAST(split_part(time, ':', 2) AS BIGINT) * 60
           + coalesce(CAST(nullif(split_part(time, ':', 3), '') AS BIGINT), 0) AS second_of_day
  FROM station_readings
  WHERE station_id IS NOT NULL AND date IS NOT NULL
    AND regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
    AND CAST(split_part(time, ':', 1) AS BIGINT) <= 23
    AND CAST(split_part(time, ':', 2) AS BIGINT) <= 59
    AND coalesce(CAST(nullif(split_part(time, ':', 3), '') AS BIGINT), 0) <= 59)
"""

STATION_DAILY_MEANS_SQL = _KEYED_SQL + """
, d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, date, second_of_day
                                 ORDER BY loaded_at DESC, reading_id DESC) AS rn FROM k)
  WHERE rn = 1)
SELECT station_id, date, count(*) AS n_readings,
       count(CASE WHEN pm25_value >= 0 THEN 1 END) AS n_valid,
       avg(CASE WHEN pm25_value >= 0 THEN pm25_value END) AS mean_pm25,
       max(CASE WHEN pm25_value >= 0 THEN pm25_value END) AS max_pm25
FROM d GROUP BY station_id, date
"""

DUPLICATE_LOADS_SQL = _KEYED_SQL + """
SELECT station_id, date, second_of_day, count(*) AS n_copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT pm25_value) AS n_values,
       arg_max(reading_id, (loaded_at, reading_id)) AS kept_reading_id
FROM k GROUP BY station_id, date, second_of_day HAVING count(*) > 1
"""
