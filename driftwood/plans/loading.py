"""Load runs: publish, append to a logged warehouse table and refresh what hangs on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.plans import feature_store, links, listings, readings
from driftwood.session import materialize
from driftwood.sources import csv_lines, sinks, table_log
from driftwood.sources.fetch import save_bodies
from driftwood.sources.files import STAGED_PREFIX, publish_plan


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def staged_file_names(lines: DataFrame) -> DataFrame:
    """``name``: what each raw CSV file is called once it is staged."""
    return readings.csv_lines_only(lines).select(F.concat(F.lit(STAGED_PREFIX), "file_name").alias("name")).distinct()


def append_staged(staged: DataFrame, names: DataFrame, warehouse: str) -> DataFrame:
    """Append the staged rows of those files ``names`` that the logged table at
    ``warehouse`` lacks, in one commit, and return these staged rows."""
    new = materialize(table_log.unloaded(names, warehouse), "new-files")
    rows = staged.join(new.select(F.col("name").alias("source_file")), "source_file", "left_semi")
    brought = table_log.append_files(readings.warehouse_rows(rows), new, warehouse)
    return staged.join(brought.withColumnRenamed("name", "source_file"), "source_file", "left_semi")


def load_readings(lines: DataFrame, warehouse: str, base: str, end: dt.datetime | None = None,
                  snapshot: DataFrame | None = None, runs: DataFrame | None = None) -> DataFrame:
    """The whole load run; returns the rows that it appended.

    Stages a CSV file for each raw file and copies it to ``<base>/store/data``,
    replacing a file of that name; appends the files that the logged table at
    ``warehouse`` lacks; registers the feature view over the table; and brings the
    station features in ``<base>/features`` forward to ``end``, by default now. A
    second run publishes the same files again and appends nothing.
    """
    spark = lines.sparkSession
    staged = materialize(readings.staged_rows(lines), "staged-readings")
    sinks.write_staged_csv(staged, f"{base}/staged", prefix="")
    failed = readings.publish_staged(spark, f"{base}/staged", f"{base}/store").where("status != 'copied'").collect()
    if failed:
        raise RuntimeError(f"{len(failed)} files were not published, the first is {failed[0]['source']}: {failed[0]['status']}")
    appended = append_staged(staged, staged_file_names(lines), warehouse)
    table = table_log.read_table(spark, warehouse)
    feature_store.register_feature_view(spark, table, registry=f"{base}/features/views")
    feature_store.materialize_job(table, f"{base}/features", end or now(), snapshot=snapshot, history=runs)
    return appended.select(*readings.CLEAN_COLUMNS)


def load_good_readings(lines: DataFrame, warehouse: str, rejects: str) -> DataFrame:
    """Append what can be cleaned to the logged table at ``warehouse``, write the
    rest to ``rejects`` with a reason, and return these rejects as stored."""
    classified = materialize(readings.classified_lines(lines), "classified-readings")
    headers = csv_lines.checked_headers(readings.csv_lines_only(lines))
    undated = headers.where(~F.array_contains("header", "date")).select(
        "file_name", F.lit(None).cast("long").alias("line_no"), F.lit(readings.NO_DATE_COLUMN).alias("reason"))
    bad = classified.where(F.col("reason") != readings.NO_DATE_COLUMN).select("file_name", "line_no", "reason")
    sinks.write_quarantine(bad.unionByName(undated), rejects)
    staged = readings.clean_rows(classified).withColumn("source_file", F.concat(F.lit(STAGED_PREFIX), "source_file"))
    append_staged(staged, staged_file_names(lines), warehouse)
    return sinks.read_by_file(lines.sparkSession, rejects, "file_name", schema="line_no long, reason string").select(
        "file_name", "line_no", "reason")


def load_good_listings(lines: DataFrame, base: str) -> DataFrame:
    """Replace the listings table in ``<base>/listings`` with the car lines that
    fit its schema, write the others to ``<base>/rejects``, and return these."""
    listings.prepare_listings_job(lines, f"{base}/staged", f"{base}/listings", f"{base}/rejects")
    stored = sinks.read_by_file(lines.sparkSession, f"{base}/rejects", "file_name",
                                schema="line_no long, reason string, column string")
    return stored.where(F.col("reason").isin(listings.TOO_MANY_FIELDS, listings.BAD_VALUE)).select(
        "file_name", "line_no", "reason", "column")


def harvest(pages: DataFrame, listing: DataFrame, answers: DataFrame, landing: str) -> DataFrame:
    """Save the new CSV files that pages link to in ``landing``; returns every new
    file with its link.

    ``answers`` holds what each ``url`` answered (``http_status``, ``body``). Only
    2xx answers are saved, each whole or not at all; names that ``listing`` has in
    the landing folder are left out.
    """
    found = materialize(links.harvest_new_links(pages, listing), "new-links")
    bodies = found.join(answers.where(F.col("http_status").between(200, 299)), "url").select("file_name", "body")
    materialize(save_bodies(bodies, landing), "saved-files")
    return found


def publish_files(listing: DataFrame, bodies: DataFrame, store: str) -> DataFrame:
    """Write each listed staged CSV file to ``store`` under its object name,
    replacing one of that name; returns all listed objects.

    ``bodies`` holds ``file_name`` and ``body``. A listed file that it lacks has
    gone since the listing was taken and is not written.
    """
    plan = publish_plan(listing)
    found = bodies.join(plan.select("file_name"), "file_name", "left_semi")
    materialize(save_bodies(found, f"{store.rstrip('/')}/data"), "published-files")
    return plan
