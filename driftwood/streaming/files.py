"""Raw readings and car files cleaned as they land, each file name once.

``readings_file_stream`` stages each raw readings file as
``transformed_<name>``, keeps a clean-rows table keyed by source file and
quarantines rejects.  ``listings_file_stream`` does the same for car files
into the listings table.  ``refresh_on_arrival`` adds the model refresh:
when a batch brings kept car rows, the price model is retrained on the whole
listings table and every listing rescored; a batch without them changes
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.joins import release_measured
from driftwood.plans import listings, models, readings
from driftwood.session import ensure_checkpoint_root, materialize
from driftwood.sources import sinks
from driftwood.streaming import drops


def _layout(root: str) -> dict[str, str]:
    return {k: f"{root}/{k}" for k in
            ["staged", "rows", "rejects", "ledger", "checkpoint", "model", "predictions", "refreshed"]}


def readings_batch(root: str):
    paths = _layout(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = drops.unprocessed(batch, paths["ledger"]).select("file_name", "line_no", "line")
        names = lines.select("file_name").distinct().persist()
        if names.isEmpty():
            return
        classified = materialize(readings.classified_lines(lines), "stream_readings")
        clean = readings.clean_rows(classified)
        sinks.write_staged_csv(clean, paths["staged"])
        sinks.write_by_file(clean, paths["rows"], "source_file")
        sinks.write_quarantine(readings.reject_rows(classified), paths["rejects"])
        drops.record(names, paths["ledger"], batch_id)
        names.unpersist()
        release_measured()

    return handle


def readings_file_stream(spark: SparkSession, landing: str, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean every readings drop under ``landing`` not processed yet, then
    return the clean rows of all files processed so far."""
    ensure_checkpoint_root(spark)
    paths = _layout(root)
    stream = drops.read_drops(spark, landing, max_files_per_trigger=max_files_per_trigger)
    drops.run_available(stream, readings_batch(root), paths["checkpoint"])
    if not sinks.path_exists(spark, paths["rows"]):
        return spark.createDataFrame([], readings.CLEAN_SCHEMA)
    return sinks.read_by_file(spark, paths["rows"], "source_file").select(
        *readings.CLEAN_COLUMNS)


def listings_batch(root: str, now: dt.datetime | None):
    paths = _layout(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = drops.unprocessed(batch, paths["ledger"]).select("file_name", "line_no", "line")
        names = lines.select("file_name").distinct().persist()
        if names.isEmpty():
            return
        classified = materialize(listings.classified_listing_lines(lines), "stream_listings")
        rows = listings.conformed_rows(classified, now)
        sinks.write_staged_csv(rows, paths["staged"])
        sinks.write_by_file(rows, paths["rows"], "source_file")
        rejects = (classified.where(F.col("reason").isNotNull())
                   .select("file_name", "line_no", "reason", "column"))
        sinks.write_quarantine(rejects, paths["rejects"])
        drops.record(names, paths["ledger"], batch_id)
        names.unpersist()
        release_measured()

    return handle


def _listings_table(spark: SparkSession, path: str) -> DataFrame:
    cols = [c for c, _ in listings.LISTING_TABLE_TYPES]
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], listings.LISTING_TABLE_SCHEMA)
    return sinks.read_by_file(spark, path, "source_file").select(*cols)


def listings_file_stream(spark: SparkSession, landing: str, root: str,
                         now: dt.datetime | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Normalise every car drop not processed yet into the listings table and
    return the table."""
    ensure_checkpoint_root(spark)
    paths = _layout(root)
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stream = drops.read_drops(spark, landing, max_files_per_trigger=max_files_per_trigger)
    drops.run_available(stream, listings_batch(root, now), paths["checkpoint"])
    return _listings_table(spark, paths["rows"])


REFRESH_KEY = ["source_file", "line_no"]


def refresh_batch(root: str, now: dt.datetime | None, forest: dict):
    """Load a batch, then refresh the model if the table holds files that no
    finished refresh has seen.

    The files are recorded after the predictions are written: a run that stops
    while it fits finds them again and fits then.
    """
    paths = _layout(root)
    load = listings_batch(root, now)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load(batch, batch_id)
        table = _listings_table(spark, paths["rows"])
        files = table.select(F.col("source_file").alias("file_name")).distinct()
        fresh = materialize(files.join(drops.ledger_names(spark, paths["refreshed"]), "file_name",
                                       "left_anti"), "files-to-refresh")
        if fresh.isEmpty():
            return
        model = models.fit(table, models.PRICE, key=REFRESH_KEY, **forest)
        models.save(model, paths["model"])
        scored = models.score_prices(model, table, key=REFRESH_KEY)
        sinks.write_version(scored, paths["predictions"])
        drops.record(fresh, paths["refreshed"], batch_id)
        release_measured()

    return handle


def refresh_on_arrival(spark: SparkSession, landing: str, root: str,
                       now: dt.datetime | None = None, max_files_per_trigger: int | None = None,
                       **forest) -> DataFrame:
    """Load new car drops; when they bring kept rows, retrain and save the
    price model on the whole table and rescore it.  Returns the current
    predictions (empty before the first refresh)."""
    ensure_checkpoint_root(spark)
    paths = _layout(root)
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stream = drops.read_drops(spark, landing, max_files_per_trigger=max_files_per_trigger)
    drops.run_available(stream, refresh_batch(root, now, forest), paths["checkpoint"])
    return sinks.read_current(spark, paths["predictions"], models.REFRESH_SCHEMA)
