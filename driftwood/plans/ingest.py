"""The whole air-quality ingest, from catalogue pages to station features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.operators.joins import broadcast_if_small
from driftwood.plans import feature_store, links, readings
from driftwood.session import materialize
from driftwood.sources import csv_files, sinks
from driftwood.sources.fetch import save_bodies
from driftwood.sources.files import LANDING, STAGED_PREFIX, csv_name, list_folder

UNCLOSED_QUOTE = "unclosed_quote"
INGESTED = ("source_file string, record_no long, station_id string, area_en string, date date, year long, "
            "month long, day long, pm25_color_id string, pm25_category string")


def ingest_catalogue(pages: DataFrame, listing: DataFrame, answers: DataFrame, warehouse: DataFrame,
                     snapshot: DataFrame, runs: DataFrame, base: str, end: dt.datetime | None = None) -> DataFrame:
    """Find the CSV files that catalogue pages link to, save, clean and load them.

    ``answers`` holds what each ``url`` answered (``http_status``, ``body``).
    Below ``base`` the job keeps ``landing`` (new files as they came),
    ``staged`` (a clean CSV per file), ``rejects`` (files and records that can't
    be cleaned, with a reason), ``readings`` (rows appended to ``warehouse``)
    and ``features`` (station snapshots up to ``end``, by default now). Returns
    the rows of this run; a second run with the same ``base`` adds none.
    """
    spark = pages.sparkSession
    landing, appended = f"{base}/landing", f"{base}/readings"
    if sinks.path_exists(spark, appended):
        warehouse = warehouse.unionByName(spark.read.parquet(appended))
    landed = listing.select("folder", "file_name")
    if sinks.path_exists(spark, landing):
        landed = landed.unionByName(list_folder(spark, landing, "*").select(F.lit(LANDING).alias("folder"), "file_name"))
    found = links.harvest_new_links(pages, landed).join(
        answers.where(F.col("http_status").between(200, 299)), "url").select("file_name", "body")
    materialize(save_bodies(found, landing), "saved-files")
    done = warehouse.select("source_file").distinct()
    # Files that an earlier run saved but did not load count as well.
    new = list_folder(spark, landing).where(csv_name(F.col("file_name"))).withColumn(
        "source_file", F.concat(F.lit(STAGED_PREFIX), "file_name")).join(
        broadcast_if_small(done), "source_file", "left_anti").select("file_name")
    if new.isEmpty():
        return spark.createDataFrame([], INGESTED)
    records, refused = csv_files.read_records(spark, landing, new)
    classified = materialize(readings.classified_lines(materialize(records, "csv-records")), "classified-records")
    clean = readings.clean_rows(classified)
    sinks.write_staged_csv(clean, f"{base}/staged")
    unclosed = refused.select(
        "file_name", F.lit(None).cast("long").alias("line_no"), F.lit(UNCLOSED_QUOTE).alias("reason"))
    sinks.write_quarantine(readings.reject_rows(classified).unionByName(unclosed), f"{base}/rejects")
    staged = clean.withColumn("source_file", F.concat(F.lit(STAGED_PREFIX), "source_file"))
    loaded = sinks.append_rows(readings.warehouse_rows(staged), appended)
    merged = feature_store.materialize_station_features(warehouse.unionByName(loaded), snapshot, runs, end)
    sinks.write_version_path(merged, f"{base}/features")
    return staged.select("source_file", F.col("line_no").alias("record_no"), "station_id", "area_en", "date",
                         "year", "month", "day", "pm25_color_id", "pm25_category")
