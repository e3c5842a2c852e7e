"""File-drop streams: each file name once, across drops, batches and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from driftwood.streaming import drops
from driftwood.streaming import files as file_streams
from tests.helpers import line_rows


def _drop(spark, folder, name, files):
    spark.createDataFrame(line_rows(files), "file_name string, line_no long, line string") \
        .coalesce(1).write.parquet(f"{folder}/{name}")


def test_reused_name_is_ignored_and_restart_adds_nothing(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    # Made-up raw drops for the test.
    _drop(spark, landing, "drop1", {"a.csv": ["date,station_id", "2024-01-01,s1"]})
    first = file_streams.readings_file_stream(spark, landing, out)
    assert [(r.source_file, r.station_id) for r in first.collect()] == [("a.csv", "s1")]
    _drop(spark, landing, "drop2", {"a.csv": ["date,station_id", "2024-02-02,s9"],
                                    "b.csv": ["date,station_id", "2024-03-03,s2",
                                              "bad,s3"]})
    second = file_streams.readings_file_stream(spark, landing, out, max_files_per_trigger=1)
    got = sorted((r.source_file, r.station_id) for r in second.collect())
    assert got == [("a.csv", "s1"), ("b.csv", "s2")]
    again = file_streams.readings_file_stream(spark, landing, out)
    assert sorted((r.source_file, r.station_id) for r in again.collect()) == got
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert [(r.file_name, r.line_no, r.reason) for r in rejects] == [("b.csv", 3, "bad_date")]


def test_part_files_without_new_names_are_not_read(spark, scratch):
    # Made-up raw files for the test, each in a part file of the same drop.
    for name in ("a.csv", "b.csv"):
        spark.createDataFrame(line_rows({name: ["date", "2024-01-01"]}), drops.LINES_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/drop")
    landed = spark.read.parquet(f"{scratch}/drop").withColumn("drop_path", F.col("_metadata.file_path"))
    lines = drops.unprocessed(landed.where("file_name = 'a.csv'"), f"{scratch}/ledger")
    assert sorted(r.line for r in lines.collect()) == ["2024-01-01", "date"]
    assert len(lines.inputFiles()) == 1
    unnamed = landed.withColumn("file_name", F.lit(None).cast("string"))
    assert drops.unprocessed(unnamed, f"{scratch}/ledger").count() == 0


def test_link_stream_emits_each_name_once(spark, scratch):
    import datetime as dt

    from driftwood.streaming import snapshots
    pages_dir, out = f"{scratch}/pages", f"{scratch}/links"
    schema = "page_id long, url string, fetched_at timestamp, http_status long, html string"

    def land(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{pages_dir}/{name}")

    # Made-up catalogue pages for the test.
    land("p1", [(1, "https://h/a", dt.datetime(2024, 1, 1), 200,
                 "<a href='/d/x.csv'>x</a><a href='/d/y.csv'>y</a>")])
    landed = spark.createDataFrame([("y.csv",)], "file_name string")
    emitted = []
    first = snapshots.catalogue_link_stream(spark, pages_dir, landed, out,
                                            download=lambda df: emitted.extend(
                                                r.file_name for r in df.collect()))
    assert [(r.file_name, r.page_id) for r in first.collect()] == [("x.csv", 1)]
    land("p2", [(2, "https://h/b", dt.datetime(2024, 2, 1), 200,
                 "<a href='/e/x.csv'>x</a><a href='/e/z.csv'>z</a>"),
                (3, "https://h/c", dt.datetime(2024, 3, 1), 503, "<a href='/f/w.csv'>w</a>")])
    second = snapshots.catalogue_link_stream(spark, pages_dir, landed, out,
                                             download=lambda df: emitted.extend(
                                                 r.file_name for r in df.collect()))
    got = sorted((r.file_name, r.url, r.page_id) for r in second.collect())
    assert got == [("x.csv", "https://h/e/x.csv", 2), ("z.csv", "https://h/e/z.csv", 2)]
    snapshots.catalogue_link_stream(spark, pages_dir, landed, out,
                                    download=lambda df: emitted.extend(
                                        r.file_name for r in df.collect()))
    assert sorted(emitted) == ["x.csv", "z.csv"]


def test_feature_stream_ignores_arrival_order(spark, scratch):
    import datetime as dt

    from driftwood.streaming import snapshots
    schema = snapshots.READINGS_SCHEMA
    t0 = dt.datetime(2024, 1, 1)

    def reading(rid, station, day, time, color):
        return (rid, "f", station, None, None, None, None, None, None, None,
                dt.date(2024, 1, day), time, color, color * 10, float(color), t0)

    rows = [reading(1, "s1", 2, "07:00", 1), reading(2, "s1", 2, "7:00", 2),
            reading(3, "s1", 1, "09:00", 3), reading(4, "s2", 1, "07:00", 4),
            reading(5, "s2", 1, "bad", 5), reading(6, "s3", 3, "00:00", 1)]
    initial = spark.createDataFrame(
        [("s2", dt.datetime(2024, 1, 1, 7, 0), 9, 90, 9.0, t0),
         ("s4", dt.datetime(2023, 1, 1), 1, 10, None, t0)],
        "station_id string, event_timestamp timestamp, pm25_color_id long, pm25_aqi long, "
        "pm25_value double, materialized_at timestamp")
    results = []
    for k, order in enumerate([[0, 1, 2, 3, 4, 5], [5, 4, 3, 2, 1, 0]]):
        folder = f"{scratch}/r{k}"
        for i, j in enumerate(order):
            spark.createDataFrame([rows[j]], schema).write.parquet(f"{folder}/d{i}")
        snap = snapshots.station_features_stream(spark, folder, initial, f"{scratch}/s{k}",
                                                 max_files_per_trigger=2 + k)
        results.append(sorted((r.station_id, r.pm25_color_id) for r in snap.collect()))
    # s1: two readings tie on time, the greater reading id wins; s2: the
    # reading ties with the stored row and wins; s4 keeps its stored row.
    assert results[0] == results[1] == [("s1", 2), ("s2", 4), ("s3", 1), ("s4", 1)]


def test_file_spread_over_parts_and_triggers_arrives_whole(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    # Made-up raw lines for the test.
    lines = ["date,station_id", *[f"2024-01-{d:02d},s{d}" for d in range(1, 29)]]
    spark.createDataFrame(line_rows({"a.csv": lines, "b.csv": lines[:9]}),
                          "file_name string, line_no long, line string") \
        .repartition(5).write.parquet(f"{landing}/drop1")
    for _ in range(2):  # the second run adds nothing
        rows = file_streams.readings_file_stream(spark, landing, out, max_files_per_trigger=2)
        got = sorted((r.source_file, r.station_id) for r in rows.collect())
        assert got == sorted([("a.csv", f"s{d}") for d in range(1, 29)]
                             + [("b.csv", f"s{d}") for d in range(1, 9)])


def test_refresh_survives_a_failed_fit(spark, scratch, monkeypatch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    header = "Brand,Model,Year,Engine_Size,Fuel_Type,Transmission,Mileage,Doors,Owner_Count,Price"
    # Made-up cars for the test.
    cars = [f"Kia,Rio,{2000 + i % 20},1.{i % 5},Petrol,Manual,{9000 + 31 * i},4,{i % 4},{5000 + 17 * i}"
            for i in range(40)]
    _drop(spark, landing, "drop1", {"c.csv": [header, *cars]})
    fit = file_streams.models.fit

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped while fitting")

    monkeypatch.setattr(file_streams.models, "fit", stopped)
    with pytest.raises(Exception, match="stopped while fitting"):
        file_streams.refresh_on_arrival(spark, landing, out)
    monkeypatch.setattr(file_streams.models, "fit", fit)
    assert file_streams.refresh_on_arrival(spark, landing, out).count() == 40
