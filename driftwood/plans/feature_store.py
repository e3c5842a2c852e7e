"""Station feature view and its latest-value snapshot.

The feature view ``pm25_features`` is keyed by the entity ``station``
(``station_id``) and stamped with the reading time (date plus hour, UTC).  A
refresh brings the per-station snapshot forward: the newest reading since the
last successful run is merged with the previous snapshot, and an older reading
never replaces a newer stored value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.dates import event_time
from driftwood.operators.latest import latest_per_key
from driftwood.operators.running import running_max
from driftwood.sources.sinks import path_exists, write_version_path

FEATURE_VIEW = "pm25_features"
ENTITY = "station"
ENTITY_KEY = "station_id"
FEATURES = ["pm25_color_id", "pm25_aqi", "pm25_value"]
SNAPSHOT_COLUMNS = [ENTITY_KEY, "event_timestamp", *FEATURES]


def feature_rows(readings: DataFrame, *more: str) -> DataFrame:
    """Readings usable as features: a station, a date and a readable time;
    ``more`` names further columns to keep."""
    ts = event_time(F.col("date"), F.col("time"))
    return (readings.where(F.col(ENTITY_KEY).isNotNull() & F.col("date").isNotNull())
            .select("reading_id", ENTITY_KEY, ts.alias("event_timestamp"), *FEATURES, *more)
            .where(F.col("event_timestamp").isNotNull()))


VIEW_SCHEMA = "feature_view string, entity string, entity_key string, time_column string, features array<string>"


def register_feature_view(spark: SparkSession, readings: DataFrame,
                          name: str = FEATURE_VIEW, registry: str | None = None) -> DataFrame:
    """Register the feature view as a temporary view and return it.

    The view is lazy: it reflects the readings table whenever it is queried.
    ``registry`` names a table of views in which the view's entity, key, time
    column and features are recorded for other sessions, once.
    """
    view = feature_rows(readings)
    view.createOrReplaceTempView(name)
    if registry:
        record = spark.createDataFrame([(name, ENTITY, ENTITY_KEY, "event_timestamp", FEATURES)], VIEW_SCHEMA)
        if path_exists(spark, registry):
            record = record.join(spark.read.parquet(registry), record.columns, "left_anti")
        if not record.isEmpty():
            record.coalesce(1).write.mode("append").parquet(registry)
    return spark.table(name)


def latest_reading_per_station(readings: DataFrame) -> DataFrame:
    """Newest reading of every station; ties go to the greater reading_id."""
    rows = feature_rows(readings)
    return latest_per_key(rows, [ENTITY_KEY], ["event_timestamp", "reading_id"],
                          ["reading_id", "event_timestamp", *FEATURES]) \
        .select(ENTITY_KEY, "reading_id", "event_timestamp", *FEATURES)


def last_successful_end(runs: DataFrame, view: str = FEATURE_VIEW) -> DataFrame:
    """One row holding the end of the newest successful refresh (NULL if none)."""
    return (runs.where((F.col("feature_view") == view) & (F.col("status") == "success"))
            .agg(F.max("end_ts").alias("last_end")))


def merge_snapshot(candidates: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge new readings into a snapshot, newest event time per station.

    Ties prefer a reading over a stored row, then the greater reading_id.
    """
    new = candidates.select(ENTITY_KEY, "event_timestamp", *FEATURES,
                            F.lit(1).alias("_src"), F.col("reading_id").alias("_rid"))
    old = snapshot.select(ENTITY_KEY, "event_timestamp", *FEATURES,
                          F.lit(0).alias("_src"), F.lit(None).cast("long").alias("_rid"))
    return latest_per_key(new.unionByName(old), [ENTITY_KEY],
                          ["event_timestamp", "_src", "_rid"],
                          ["event_timestamp", *FEATURES]).select(*SNAPSHOT_COLUMNS)


def materialize_station_features(readings: DataFrame, snapshot: DataFrame, runs: DataFrame,
                                 end: dt.datetime | None = None) -> DataFrame:
    """The snapshot brought forward to ``end`` (default: now).

    Readings count when their event time lies in (last successful end, end];
    with no successful run every reading up to ``end`` counts.  The window
    also bounds the readings' date, which prunes the scan; a day is added on
    each side, as event times follow from date and time.
    """
    end_col = F.lit(end) if end is not None else F.current_timestamp()
    # The run history is a handful of rows; its one aggregate value becomes a
    # literal, so the time filter prunes rows before the shuffle.
    last_end = last_successful_end(runs).first()["last_end"]
    day = F.date_add(F.to_date(end_col), 1)
    readings = readings.where(F.col("date") <= day)
    if last_end is not None:
        readings = readings.where(F.col("date") >= F.date_sub(F.to_date(F.lit(last_end)), 1))
    rows = feature_rows(readings).where(F.col("event_timestamp") <= end_col)
    if last_end is not None:
        rows = rows.where(F.col("event_timestamp") > F.lit(last_end))
    return merge_snapshot(rows, snapshot)


def point_in_time_features(readings: DataFrame,
                           lead: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Each reading's value with the station features known ``lead`` before it.

    A reading is known once it has both happened and been loaded. The newest
    one known counts, however old; of repeated loads the last one known by
    then. What became known later never changes a row.
    """
    rows = feature_rows(readings, "loaded_at")
    known = rows.select(ENTITY_KEY, F.greatest("event_timestamp", "loaded_at").alias("at"), F.lit(0).alias("asks"),
                        F.struct("event_timestamp", "loaded_at", "reading_id", *FEATURES).alias("known"))
    asked = rows.select(ENTITY_KEY, (F.col("event_timestamp") - F.lit(lead)).alias("at"), F.lit(1).alias("asks"),
                        F.struct("reading_id", "event_timestamp", "pm25_value").alias("row"))
    both = known.unionByName(asked, allowMissingColumns=True)
    return running_max(both, ENTITY_KEY, ["at", "asks"], F.col("known"), "newest").where("asks = 1").select(
        "row.reading_id", ENTITY_KEY, "row.event_timestamp", F.col("row.pm25_value").alias("target_value"),
        F.col("newest.reading_id").alias("feature_reading_id"),
        F.col("newest.event_timestamp").alias("feature_timestamp"), *[f"newest.{c}" for c in FEATURES])


RUN_SCHEMA = ("run_id long, feature_view string, entity string, status string, "
              "start_ts timestamp, end_ts timestamp, finished_at timestamp, snapshot string")
SNAPSHOT_SCHEMA = ("station_id string, event_timestamp timestamp, pm25_color_id long, "
                   "pm25_aqi long, pm25_value double")


def materialize_job(readings: DataFrame, store_root: str, end: dt.datetime,
                    view: str = FEATURE_VIEW, snapshot: DataFrame | None = None,
                    history: DataFrame | None = None) -> DataFrame:
    """Bring the stored snapshot forward to ``end`` and record the run.

    The store holds ``runs`` (the refresh history, each successful run
    naming its snapshot) and ``snapshots`` (one folder per attempt, never
    rewritten).  The merged snapshot is written first; the run record that
    makes it current is appended last, so a failure in between leaves the
    previous snapshot in force.  A rerun with an ``end`` that already
    succeeded changes nothing and returns that snapshot.  A store without a
    run goes on from ``snapshot`` and the run ``history`` kept elsewhere.
    """
    spark = readings.sparkSession
    runs_path = f"{store_root}/runs"
    runs = (spark.read.parquet(runs_path) if path_exists(spark, runs_path)
            else spark.createDataFrame([], RUN_SCHEMA))
    ok = runs.where((F.col("feature_view") == view) & (F.col("status") == "success"))
    same = ok.where(F.col("end_ts") == F.lit(end)).select("snapshot").first()
    if same is not None:
        return spark.read.parquet(same["snapshot"])
    last = ok.orderBy(F.desc("end_ts")).select("end_ts", "snapshot").first()
    if last is not None:
        snapshot = spark.read.parquet(last["snapshot"])
    else:
        snapshot = spark.createDataFrame([], SNAPSHOT_SCHEMA) if snapshot is None else snapshot
        if history is not None:
            runs = history
            last = last_successful_end(history, view).select(F.col("last_end").alias("end_ts")).first()
    merged = materialize_station_features(readings, snapshot, runs, end)
    path = write_version_path(merged, f"{store_root}/snapshots")
    run_id = int(end.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    record = spark.createDataFrame(
        [(run_id, view, ENTITY, "success", last["end_ts"] if last else None, end,
          dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), path)], RUN_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(runs_path)
    return spark.read.parquet(path)


FEATURE_ROWS_CTE = """
WITH r AS (
  SELECT reading_id, station_id,
         CAST(date AS TIMESTAMP)
           + to_seconds(CAST(split_part(time, ':', 1) AS BIGINT) * 3600
                        + CAST(split_part(time, ':', 2) AS BIGINT) * 60
                        + coalesce(CAST(nullif(split_part(time, ':', 3), '') AS BIGINT), 0))
           AS event_timestamp,
         pm25_color_id, pm25_aqi, pm25_value
  FROM station_readings
  WHERE station_id IS NOT NULL AND date IS NOT NULL
    AND regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
    AND CAST(split_part(time, ':', 1) AS BIGINT) <= 23
    AND CAST(split_part(time, ':', 2) AS BIGINT) <= 59
    AND coalesce(CAST(nullif(split_part(time, ':', 3), '') AS BIGINT), 0) <= 59
)
"""

LATEST_READING_SQL = FEATURE_ROWS_CTE + """
SELECT station_id, reading_id, event_timestamp, pm25_color_id, pm25_aqi, pm25_value
FROM (SELECT *, row_number() OVER (PARTITION BY station_id
                                   ORDER BY event_timestamp DESC, reading_id DESC) AS rn
      FROM r)
WHERE rn = 1
"""

FEATURE_VIEW_SQL = FEATURE_ROWS_CTE + """
SELECT reading_id, station_id, event_timestamp, pm25_color_id, pm25_aqi, pm25_value FROM r
"""

MATERIALIZE_SQL = FEATURE_ROWS_CTE + """
, last AS (SELECT max(end_ts) AS e FROM feature_runs
           WHERE feature_view = 'pm25_features' AND status = 'success'),
cand AS (
  SELECT station_id, event_timestamp, pm25_color_id, pm25_aqi, pm25_value,
         1 AS src, reading_id
  FROM r, last
  WHERE (last.e IS NULL OR r.event_timestamp > CAST(last.e AS TIMESTAMP))
    AND r.event_timestamp <= CAST(now() AS TIMESTAMP)
  UNION ALL
  SELECT station_id, CAST(event_timestamp AS TIMESTAMP), pm25_color_id, pm25_aqi, pm25_value,
         0, NULL
  FROM station_features)
SELECT station_id, event_timestamp, pm25_color_id, pm25_aqi, pm25_value
FROM (SELECT *, row_number() OVER (PARTITION BY station_id
                                   ORDER BY event_timestamp DESC, src DESC,
                                            reading_id DESC NULLS LAST) AS rn
      FROM cand)
WHERE rn = 1
"""

POINT_IN_TIME_SQL = FEATURE_ROWS_CTE + """
, loads AS (SELECT r.*, s.loaded_at FROM r JOIN station_readings s USING (reading_id)),
pairs AS (
  SELECT a.reading_id, a.station_id, a.event_timestamp, a.pm25_value AS target_value,
         b.reading_id AS feature_reading_id, b.event_timestamp AS feature_timestamp,
         b.pm25_color_id, b.pm25_aqi, b.pm25_value,
         row_number() OVER (PARTITION BY a.reading_id
                            ORDER BY b.event_timestamp DESC NULLS LAST, b.loaded_at DESC, b.reading_id DESC) AS n
  FROM loads a LEFT JOIN loads b
    ON a.station_id = b.station_id
   AND greatest(b.event_timestamp, b.loaded_at) <= a.event_timestamp - INTERVAL 24 HOUR)
SELECT * EXCLUDE (n) FROM pairs WHERE n = 1
"""
