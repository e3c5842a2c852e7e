"""Episodes of very high PM2.5 per station."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.operators.latest import latest_per_key
from driftwood.operators.running import running_max
from driftwood.plans.feature_store import FEATURE_ROWS_CTE, feature_rows

# Colour ids from here on are the band 'Very High'.
VERY_HIGH = 4


def bad_air_episodes(readings: DataFrame, max_gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Runs of successive readings in the highest band, each at most ``max_gap``
    after the one before: ``station_id``, ``started_at``, ``ended_at``,
    ``n_readings`` and ``peak_value``.

    Of repeated loads of a reading the last counts. Readings without a colour
    id are passed over; values below zero or not a number are sensor errors and
    never the peak, which is NULL if no other value is left.
    """
    loads = latest_per_key(feature_rows(readings, "loaded_at"), ["station_id", "event_timestamp"],
                           ["loaded_at", "reading_id"], ["pm25_color_id", "pm25_value"])
    rows = loads.where(F.col("pm25_color_id").isNotNull()).select(
        "station_id", "event_timestamp", "pm25_value", (F.col("pm25_color_id") >= VERY_HIGH).alias("high"))
    told = running_max(rows, "station_id", ["event_timestamp"], F.struct("event_timestamp", "high"),
                       "previous", current=False).where("high")
    goes_on = F.col("previous.high") & (F.col("event_timestamp") <= F.col("previous.event_timestamp") + F.lit(max_gap))
    starts = F.when(~F.coalesce(goes_on, F.lit(False)), F.col("event_timestamp"))
    value = F.col("pm25_value")
    return (running_max(told, "station_id", ["event_timestamp"], starts, "started_at")
            .groupBy("station_id", "started_at").agg(
                F.max("event_timestamp").alias("ended_at"), F.count(F.lit(1)).alias("n_readings"),
                F.max(F.when((value >= 0) & ~F.isnan(value), value)).alias("peak_value")))


BAD_AIR_EPISODES_SQL = FEATURE_ROWS_CTE + """
, loads AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.station_id, event_timestamp
                                 ORDER BY s.loaded_at DESC, reading_id DESC) AS n
  FROM r JOIN station_readings s USING (reading_id)),
steps AS (
  SELECT *, pm25_color_id >= 4 AS high,
         lag(pm25_color_id >= 4) OVER w AND event_timestamp <= lag(event_timestamp) OVER w + INTERVAL 24 HOUR AS near
  FROM loads WHERE n = 1 AND pm25_color_id IS NOT NULL
  WINDOW w AS (PARTITION BY station_id ORDER BY event_timestamp)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE near IS NOT TRUE) OVER (PARTITION BY station_id ORDER BY event_timestamp) AS episode
  FROM steps WHERE high)
SELECT station_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS n_readings,
       max(pm25_value) FILTER (WHERE pm25_value >= 0 AND NOT isnan(pm25_value)) AS peak_value
FROM numbered GROUP BY station_id, episode
"""
