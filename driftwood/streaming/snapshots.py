"""Per-key snapshots kept current by a stream, independent of arrival order.

Each batch merges its candidates into the current snapshot with a
newest-wins aggregate and writes the result as a new version named by the
batch id; a commit row appended last makes it current.  The merge is a
maximum over a total order, so it is idempotent and order-free: replaying a
batch or splitting the input differently yields the same snapshot.

``station_features_stream`` keeps the latest feature row per station;
``catalogue_link_stream`` keeps the best link per CSV file name and emits
each name for download once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators.joins import broadcast_if_small, release_measured
from driftwood.operators.latest import latest_per_key
from driftwood.plans import feature_store, links
from driftwood.session import ensure_checkpoint_root, materialize
from driftwood.sources.sinks import new_run_id, path_exists
from driftwood.streaming.drops import run_available


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed snapshot version, if any."""
    commits = f"{root}/commits"
    if not path_exists(spark, commits):
        return None
    last = (spark.read.parquet(commits)
            .orderBy(F.desc("batch_id"), F.desc("committed_at")).first())
    return None if last is None else last["path"]


def write_batch_version(root: str, merged: DataFrame, batch_id: int) -> str:
    """Write a batch's snapshot to a folder of its own (a replayed batch
    writes a new one) and return the folder."""
    path = f"{root}/versions/batch={batch_id}-{new_run_id()}"
    merged.write.mode("errorifexists").parquet(path)
    return path


def commit_version(spark: SparkSession, root: str, batch_id: int, path: str) -> None:
    """Make a written version current: the commit row is the last write."""
    (spark.createDataFrame([(batch_id, path)], "batch_id long, path string")
     .withColumn("committed_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{root}/commits"))


def merging_handler(root: str, candidates: Callable[[DataFrame], DataFrame],
                    initial: Callable[[SparkSession], DataFrame], keys: list[str],
                    order: list[str], payload: list[str],
                    after: Callable[[DataFrame, DataFrame, int], None] | None = None):
    """foreachBatch handler merging ``candidates(batch)`` into the snapshot."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = current_version(spark, root)
        state = spark.read.parquet(version) if version else initial(spark)
        merged = latest_per_key(state.unionByName(candidates(batch)), keys, order, payload)
        path = write_batch_version(root, merged.select(*keys, *payload), batch_id)
        commit_version(spark, root, batch_id, path)
        if after is not None:
            after(spark.read.parquet(path), state, batch_id)
        release_measured()

    return handle


def _snapshot_rows(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(feature_store.ENTITY_KEY, "event_timestamp", *feature_store.FEATURES,
                           F.lit(0).alias("src"), F.lit(None).cast("long").alias("reading_id"))


def _reading_rows(batch: DataFrame) -> DataFrame:
    rows = feature_store.feature_rows(batch)
    return rows.select(feature_store.ENTITY_KEY, "event_timestamp", *feature_store.FEATURES,
                       F.lit(1).alias("src"), "reading_id")


READINGS_SCHEMA = ("reading_id long, source_file string, station_id string, name_th string, "
                   "name_en string, area_th string, area_en string, station_type string, "
                   "lat double, long double, date date, time string, pm25_color_id long, "
                   "pm25_aqi long, pm25_value double, loaded_at timestamp")


def station_features_stream(spark: SparkSession, readings_dir: str, initial: DataFrame,
                            root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every reading file under ``readings_dir`` into the per-station
    snapshot that starts from ``initial``; returns the current snapshot.

    Ties on event time prefer a reading over a stored row, then the greater
    reading_id; the internal columns that carry this order are kept in the
    stored versions and dropped from the result.
    """
    ensure_checkpoint_root(spark)
    reader = spark.readStream.schema(READINGS_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(readings_dir)
    payload = ["event_timestamp", *feature_store.FEATURES, "src", "reading_id"]
    handler = merging_handler(root, _reading_rows, lambda s: _snapshot_rows(initial),
                              [feature_store.ENTITY_KEY],
                              ["event_timestamp", "src", "reading_id"], payload)
    run_available(stream, handler, f"{root}/checkpoint")
    version = current_version(spark, root)
    snap = spark.read.parquet(version) if version else _snapshot_rows(initial)
    return snap.select(*feature_store.SNAPSHOT_COLUMNS)


PAGES_SCHEMA = ("page_id long, url string, fetched_at timestamp, http_status long, "
                "html string")
LINK_COLUMNS = ["file_name", "url", "page_id"]


def _link_candidates(landed: DataFrame, excluded: list[str]):
    def candidates(batch: DataFrame) -> DataFrame:
        found = (links.page_links(links.ok_pages(batch), ["url", "fetched_at"])
                 .where(links.is_csv_link(F.col("href")))
                 .withColumn("file_name", links.link_file_name(F.col("href")))
                 .where(~F.col("file_name").isin(excluded))
                 .join(broadcast_if_small(landed), "file_name", "left_anti"))
        best = latest_per_key(found, ["file_name"], ["fetched_at", "page_id", "pos"],
                              ["fetched_at", "page_id", "pos", "url", "href"])
        return best.select("file_name", "fetched_at", "page_id", "pos",
                           links.resolve_url(F.col("url"), F.col("href"))["url"].alias("url"))
    return candidates


def catalogue_link_stream(spark: SparkSession, pages_dir: str, landed: DataFrame, root: str,
                          excluded: list[str] | None = None,
                          download: Callable[[DataFrame], None] | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch fetched pages and keep the best link per new CSV file name.

    ``landed`` holds the file names already in the landing folder.  Each
    batch merges its links into the snapshot (latest-fetched page, then the
    greater page_id, then the page's last link) and appends the names never
    emitted before to ``<root>/emitted``; ``download``, when given, receives
    exactly those rows, so every file is fetched once across batches and
    restarts.  Returns the current ``file_name, url, page_id`` snapshot.
    """
    ensure_checkpoint_root(spark)
    excluded = links.DEFAULT_EXCLUDED if excluded is None else excluded
    names = landed.select("file_name").distinct()
    emitted = f"{root}/emitted"

    def emit(merged: DataFrame, _state: DataFrame, batch_id: int) -> None:
        seen = (spark.read.parquet(emitted).select("file_name") if path_exists(spark, emitted)
                else spark.createDataFrame([], "file_name string"))
        new = materialize(merged.join(broadcast_if_small(seen), "file_name", "left_anti")
                          .select(*LINK_COLUMNS), "new_links")
        if new.isEmpty():
            return
        if download is not None:
            download(new)
        new.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(emitted)

    empty = "file_name string, fetched_at timestamp, page_id long, pos long, url string"
    handler = merging_handler(root, _link_candidates(names, excluded),
                              lambda s: s.createDataFrame([], empty), ["file_name"],
                              ["fetched_at", "page_id", "pos"], ["fetched_at", "page_id", "pos", "url"],
                              after=emit)
    reader = spark.readStream.schema(PAGES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_available(reader.parquet(pages_dir), handler, f"{root}/checkpoint")
    version = current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], "file_name string, url string, page_id long")
    return spark.read.parquet(version).select(*LINK_COLUMNS)
