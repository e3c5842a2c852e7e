"""Replace the readings of files that were published again with revised values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.plans import feature_store
from driftwood.session import materialize
from driftwood.sources import csv_lines, sinks, table_log, typed_csv
from driftwood.sources.fetch import save_bodies
from driftwood.sources.files import csv_name

SHOWN = ["source_file", "station_id", "date", "time", "pm25_color_id", "pm25_aqi", "pm25_value"]
BAD_VALUE = "bad_value"
# Columns that the load itself fills.
MADE = ("reading_id", "source_file", "loaded_at")


def _conformed(found: typed_csv.TypedFiles, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records in the table's columns and those that only the files have, and
    all failed files with a reason."""
    wanted = {f.name: f.dataType.simpleString() for f in table.schema if f.name not in MADE}
    good = found.files.where("reason is null")
    more = good.select(F.inline("columns")).where(~F.col("name").isin(*table.columns)).distinct().collect()
    for name in sorted({c.name for c in more}):
        kinds = [typed_csv.KINDS.index(c.type) for c in more if c.name == name]
        wanted[name] = typed_csv.KINDS[max(kinds)] if max(kinds) < 2 or len(set(kinds)) == 1 else "string"
    rows = found.records.join(good.select("file_name"), "file_name", "left_semi")
    texts = rows.select(F.col("file_name").alias("source_file"), "line_no",
                        *[csv_lines.cell(c).alias(f"text_{i}") for i, c in enumerate(wanted)])
    cells = [typed_csv.typed(F.col(f"text_{i}"), kind).alias(c) for i, (c, kind) in enumerate(wanted.items())]
    misfit = F.greatest(F.lit(False), *[F.col(f"text_{i}").isNotNull() & F.col(c).isNull() for i, c in enumerate(wanted)])
    read = materialize(texts.select("*", *cells).withColumn("misfit", misfit), "revised-records")
    bad = read.where("misfit").groupBy(F.col("source_file").alias("file_name")).agg(
        F.lit(BAD_VALUE).alias("reason"), F.min("line_no").alias("line_no"))
    failed = found.files.where("reason is not null").select("file_name", "reason", "line_no").unionByName(bad)
    return read.join(bad.select(F.col("file_name").alias("source_file")), "source_file", "left_anti").select(
        F.xxhash64("source_file", "line_no").alias("reading_id"), "source_file", *wanted,
        F.current_timestamp().alias("loaded_at")), failed


def reload_revised(bodies: DataFrame, warehouse: str, snapshot: DataFrame, base: str) -> DataFrame:
    """Replace the rows of files that the logged table at ``warehouse`` holds by
    those of ``bodies`` (``file_name``, ``body``), all in one commit.

    Fields are read by header name into the table's types. A file that can't be
    read strictly, or holds a value that doesn't fit, keeps its rows; it is listed
    in ``<base>/failed``. Columns that the table lacks are added. The station
    features in ``snapshot`` are worked out anew for stations of replaced rows and
    written to ``<base>/features``.

    Returns the readings whose number has changed, with the number of equal rows
    before and after. Running again changes nothing more.
    """
    spark = bodies.sparkSession
    known = table_log.loaded_names(spark, warehouse).select(F.col("name").alias("file_name")).distinct()
    revised = bodies.where(csv_name(F.col("file_name"))).join(known, "file_name", "left_semi")
    names = materialize(save_bodies(revised, f"{base}/revised"), "revised-files")
    table = table_log.read_table(spark, warehouse)
    rows, failed = _conformed(typed_csv.read_files(spark, f"{base}/revised", names), table)
    failed = materialize(failed, "failed-files")
    sinks.write_version_path(failed, f"{base}/failed")
    good = names.join(failed, "file_name", "left_anti").select(F.col("file_name").alias("source_file"))
    after = materialize(rows, "revised-rows")
    before = materialize(table.join(good, "source_file", "left_semi").select(*SHOWN), "replaced-rows")
    table_log.append_files(after, good.select(F.col("source_file").alias("name")), warehouse, replace=True)

    stations = before.select("station_id").union(after.select("station_id")).distinct()
    now = table_log.read_table(spark, warehouse).join(stations, "station_id", "left_semi")
    features = feature_store.latest_reading_per_station(now).select(*feature_store.SNAPSHOT_COLUMNS)
    kept = snapshot.select(*feature_store.SNAPSHOT_COLUMNS).join(stations, "station_id", "left_anti")
    sinks.write_version_path(kept.unionByName(features), f"{base}/features")

    both = before.withColumn("side", F.lit(0)).unionByName(after.select(*SHOWN).withColumn("side", F.lit(1)))
    return both.groupBy(*SHOWN).agg(F.count_if(F.col("side") == 0).alias("n_before"),
                                    F.count_if(F.col("side") == 1).alias("n_after")).where("n_before != n_after")
