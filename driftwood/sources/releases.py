"""Publish sets of files so that readers find a whole release or the one before.

Each release has a folder of its own with its files and a list of its contents.
A numbered pointer, written last and all at once, makes it the current one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.session import materialize
from driftwood.sources.fetch import save_bodies
from driftwood.sources.files import PUBLISH_PREFIX, csv_name
from driftwood.sources.sinks import new_run_id, path_exists
from driftwood.sources.table_log import put_if_absent

CONTENTS = "object_name string, size_bytes long, sha256 string"


def current_release(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """Number and folder of the release that readers find now; -1 and None
    before the first one."""
    pointers = f"{store.rstrip('/')}/current"
    if not path_exists(spark, pointers):
        return -1, None
    newest = spark.read.schema("number long, folder string").json(pointers).orderBy(F.desc("number")).first()
    return (newest["number"], newest["folder"]) if newest else (-1, None)


def read_release(spark: SparkSession, store: str) -> DataFrame:
    """Contents of the current release, with each object's ``path``."""
    _, folder = current_release(spark, store)
    if folder is None:
        return spark.createDataFrame([], f"{CONTENTS}, path string")
    return spark.read.schema(CONTENTS).parquet(f"{folder}/contents").withColumn(
        "path", F.concat(F.lit(f"{folder}/"), "object_name"))


def publish_release(files: DataFrame, store: str) -> DataFrame:
    """Publish the CSV files among ``files`` (``file_name``, ``body``) as one
    release and return its contents: ``object_name``, ``size_bytes``, ``sha256``.

    A run that stops midway leaves the release before in force, and so does one
    whose stored sizes don't match the list. If nothing has changed since the
    current release, that one stays. Of releases published at the same time, the
    last to finish is current. A null body is an empty file.
    """
    spark = files.sparkSession
    body = F.coalesce("body", F.lit(""))
    chosen = files.where(csv_name(F.col("file_name"))).select("file_name", body.alias("body"))
    contents = materialize(chosen.select(
        F.concat(F.lit(PUBLISH_PREFIX), "file_name").alias("object_name"),
        F.octet_length("body").cast("long").alias("size_bytes"), F.sha2("body", 256).alias("sha256")), "release-contents")
    number, folder = current_release(spark, store)
    if folder is not None:
        before = read_release(spark, store).select(*contents.columns)
        if contents.exceptAll(before).isEmpty() and before.exceptAll(contents).isEmpty():
            return before
    folder = f"{store.rstrip('/')}/releases/{new_run_id()}"
    materialize(save_bodies(chosen, f"{folder}/{PUBLISH_PREFIX.rstrip('/')}"), "released-files")
    # Spark's listing leaves out empty files.
    stored = spark.read.format("binaryFile").load(f"{folder}/{PUBLISH_PREFIX}").select(
        F.concat(F.lit(PUBLISH_PREFIX), F.col("_metadata.file_name")).alias("object_name"), F.col("length").alias("size_bytes"))
    missing = contents.where("size_bytes > 0").join(stored, ["object_name", "size_bytes"], "left_anti")
    if not missing.isEmpty():
        raise RuntimeError(f"not stored whole: {missing.first()['object_name']}")
    contents.write.parquet(f"{folder}/contents")
    while not put_if_absent(spark, f"{store.rstrip('/')}/current/{number + 1:020d}.json",
                            json.dumps({"number": number + 1, "folder": folder})):
        number += 1
    return spark.read.schema(CONTENTS).parquet(f"{folder}/contents")
