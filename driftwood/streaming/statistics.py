"""The price model's category codes and feature moments, kept current as car files land.

Each file leaves a few rows in a logged table: how many cars have each label,
and the count, mean and squared deviation of each number. Codes and moments of
all files follow from these rows alone, so a refresh reads only new files. A
category's moments are worked out from its label counts each time, because a
new label can shift the codes of those after it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import features
from driftwood.operators.encoding import CATEGORY_COLUMNS
from driftwood.operators.features import FEATURES
from driftwood.operators.joins import broadcast_if_small, release_measured
from driftwood.operators.ranking import number_within
from driftwood.plans import listings
from driftwood.session import ensure_checkpoint_root, materialize
from driftwood.sources import sinks, table_log
from driftwood.streaming import drops

NUMBERS = [c for c in FEATURES if c not in CATEGORY_COLUMNS]
STATISTICS = "source_file string, feature string, label string, n long, mean double, squares double"
MOMENTS = "feature string, n long, mean double, std double, version long"


def file_statistics(rows: DataFrame) -> DataFrame:
    """What is kept of each ``source_file`` of prepared listings.

    A row for each label with its cars to learn from (maybe none: the label still
    takes a code), and one for each number with count, mean and summed squares of
    the deviations from that mean. Cars to learn from have all features and a price.
    """
    cars = features.with_car_features(rows)
    learned = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*CATEGORY_COLUMNS, "price"]], features.usable(NUMBERS))
    cars = cars.select("source_file", learned.cast("long").alias("learned"), *CATEGORY_COLUMNS,
                       *[F.col(c).cast("double").alias(c) for c in NUMBERS])
    labels = cars.unpivot(["source_file", "learned"], CATEGORY_COLUMNS, "feature", "label").where("label is not null").groupBy(
        "source_file", "feature", "label").agg(F.sum("learned").alias("n"))
    numbers = cars.where("learned = 1").unpivot(["source_file"], NUMBERS, "feature", "x").groupBy("source_file", "feature").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), (F.var_pop("x") * F.count("x")).alias("squares"))
    return labels.unionByName(numbers, allowMissingColumns=True).select("source_file", "feature", "label", "n", "mean", "squares")


def codes_of(statistics: DataFrame) -> DataFrame:
    """``column_name``, ``label`` and ``code``: the sorted labels of all files, numbered from zero."""
    labels = statistics.where("label is not null").select(F.col("feature").alias("column_name"), "label").distinct()
    return number_within(labels, "column_name", [F.col("label")])


def moments_of(statistics: DataFrame, codes: DataFrame) -> DataFrame:
    """``feature``, ``n``, ``mean`` and ``std`` over the cars of all files; without
    any the count is zero and the others are null."""
    codes = codes.select(F.col("column_name").alias("feature"), "label", F.col("code").cast("double").alias("code"))
    parts = statistics.where("n > 0").groupBy("feature", "label", "mean").agg(F.sum("n").alias("n"), F.sum("squares").alias("squares"))
    parts = parts.join(broadcast_if_small(codes), ["feature", "label"], "left").select(
        "feature", "n", F.coalesce("code", "mean").alias("mean"), F.coalesce("squares", F.lit(0.0)).alias("squares"))
    centres = parts.groupBy("feature").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("centre"))
    found = parts.join(F.broadcast(centres), "feature").groupBy("feature").agg(  # ten rows
        F.sum("n").alias("n"), F.first("centre").alias("mean"),
        F.sqrt(F.sum(F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("centre"), 2)) / F.sum("n")).alias("std"))
    every = statistics.sparkSession.createDataFrame([(c,) for c in FEATURES], "feature string")
    return every.join(found, "feature", "left").select("feature", F.coalesce("n", F.lit(0)).alias("n"), "mean", "std")


def statistics_batch(root: str):
    """Add the statistics of a batch's new files, each file once: names that the
    table holds already, after a stop between the two last steps, are left out."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = materialize(drops.unprocessed(batch, f"{root}/ledger"), "car-lines")
        names = lines.select("file_name").distinct()
        if names.isEmpty():
            return
        rows = materialize(listings.prepare_listings(lines), "car-rows")
        table_log.append_files(file_statistics(rows),
                               names.withColumnRenamed("file_name", "name"), f"{root}/statistics")
        drops.record(names, f"{root}/ledger", batch_id)
        release_measured()

    return handle


def refresh_model_statistics(spark: SparkSession, landing: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the car drops under ``landing`` not seen yet and return the current
    ``feature``, ``n``, ``mean`` and ``std``.

    Below ``root`` lie the statistics of all files and the current ``codes`` and
    ``moments``. Without new files nothing is written.
    """
    ensure_checkpoint_root(spark)
    stream = drops.read_drops(spark, landing, max_files_per_trigger=max_files_per_trigger)
    drops.run_available(stream, statistics_batch(root), f"{root}/checkpoint")
    log = table_log.commits(spark, f"{root}/statistics")
    newest = log[-1].version if log else -1
    current = sinks.read_current(spark, f"{root}/moments", MOMENTS)
    saved = current.first()
    if saved is None or saved.version != newest:
        statistics = (table_log.read_table(spark, f"{root}/statistics") if log else spark.createDataFrame([], STATISTICS))
        codes = sinks.write_version(codes_of(statistics), f"{root}/codes")
        # The moments name the commit they hold for; written last, they complete the refresh.
        current = sinks.write_version(moments_of(statistics, codes).withColumn("version", F.lit(newest).cast("long")), f"{root}/moments")
        release_measured()
    return current.select("feature", "n", "mean", "std")
