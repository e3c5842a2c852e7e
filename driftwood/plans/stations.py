"""One clean record per station from the details that its readings carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXTS = ["name_th", "name_en", "area_th", "area_en", "station_type"]
# All characters that Unicode calls white space.
SPACES = r"[\s\x0B\x{85}\p{Z}]+"


def station_directory(readings: DataFrame) -> DataFrame:
    """``station_id`` with the names, areas, type and position it has most often.

    Texts are trimmed and runs of white space in them become one space; null and
    empty ones don't count. Equally frequent texts go by code point. ``lat`` and
    ``long`` come from one pair without nulls or NaN; equally frequent pairs go by
    ``lat``, then ``long``. What a station never has is null. Readings without a
    station are left out. Counts are added up per distinct value first, so a
    station with many readings is no larger than others.
    """
    nowhere, unnamed = F.lit(None).cast("double"), F.lit(None).cast("string")
    texts = [F.struct(F.lit(c).alias("detail"), F.nullif(F.trim(F.regexp_replace(c, SPACES, " ")), F.lit("")).alias("text"),
                      nowhere.alias("lat"), nowhere.alias("long")) for c in TEXTS]
    known = ~F.isnan("lat") & ~F.isnan("long")
    place = F.struct(F.lit("place").alias("detail"), unnamed.alias("text"), F.when(known, F.col("lat")).alias("lat"),
                     F.when(known, F.col("long")).alias("long"))
    counts = readings.where("station_id is not null").select("station_id", F.inline(F.array(*texts, place))).groupBy(
        "station_id", "detail", "text", "lat", "long").agg(F.count(F.lit(1)).alias("n"))
    named = [F.min(F.when((F.col("detail") == c) & F.col("text").isNotNull(), F.struct(-F.col("n"), "text")))["text"].alias(c)
             for c in TEXTS]
    placed = F.min(F.when(F.col("lat").isNotNull() & F.col("long").isNotNull(), F.struct(-F.col("n"), "lat", "long")))
    return counts.groupBy("station_id").agg(*named, placed["lat"].alias("lat"), placed["long"].alias("long"))


STATION_DIRECTORY_SQL = r"""
WITH details AS (
  UNPIVOT (SELECT station_id, name_th, name_en, area_th, area_en, station_type FROM station_readings)
  ON name_th, name_en, area_th, area_en, station_type INTO NAME detail VALUE raw),
texts AS (
  SELECT station_id, detail, trim(regexp_replace(raw, '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')) AS text, count(*) AS n
  FROM details GROUP BY 1, 2, 3 HAVING text <> ''),
chosen AS (
  SELECT station_id, detail, text FROM texts
  QUALIFY row_number() OVER (PARTITION BY station_id, detail ORDER BY n DESC, text COLLATE "binary") = 1),
places AS (
  SELECT station_id, lat, long FROM station_readings
  WHERE lat IS NOT NULL AND long IS NOT NULL AND NOT isnan(lat) AND NOT isnan(long)
  GROUP BY station_id, lat, long QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, lat, long) = 1)
SELECT s.station_id,
       max(text) FILTER (detail = 'name_th') AS name_th, max(text) FILTER (detail = 'name_en') AS name_en,
       max(text) FILTER (detail = 'area_th') AS area_th, max(text) FILTER (detail = 'area_en') AS area_en,
       max(text) FILTER (detail = 'station_type') AS station_type, any_value(lat) AS lat, any_value(long) AS long
FROM (SELECT DISTINCT station_id FROM station_readings WHERE station_id IS NOT NULL) s
LEFT JOIN chosen USING (station_id) LEFT JOIN places USING (station_id)
GROUP BY s.station_id
"""
