"""Jobs with side effects: staging, quarantine, loads, snapshots and copies."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from driftwood.plans import feature_store, listings, readings
from driftwood.sources import sinks
from driftwood.sources.files import list_staged
from tests.helpers import lines_df, rows_of

# Made-up raw drops for the test.
READINGS = {
    "r1.csv": ["station_id,date,time,pm25_color_id,remark",
               's1,2024-1-5,07:00,2,"a, b"', "s2,2024-01-06,08:00,x,", "s3,bad,09:00,1,",
               "s1,2024-1-5,07:00,2,\"a, b\"", "s4,2024-01-07,10:00,1,extra,field", ""],
    "r2.csv": ["date,station_id", "2024-02-01,s5", "2024-02-01,  s6  "],
    "nodate.csv": ["station_id,pm25_color_id", "s7,1"],
    "skip.txt": ["date,station_id", "2024-02-01,s8"],
}


def test_clean_readings_job_stages_quarantines_and_reruns_empty(spark, scratch):
    lines = lines_df(spark, READINGS)
    staged, rejects = f"{scratch}/staged", f"{scratch}/rejects"
    first = readings.clean_readings_job(lines, staged, rejects)
    assert rows_of(first.select("source_file", "line_no")) == [
        ("r1.csv", 2), ("r1.csv", 5), ("r2.csv", 2), ("r2.csv", 3)]
    names = {r.file_name for r in list_staged(spark, staged).collect()}
    assert names == {"transformed_r1.csv", "transformed_r2.csv"}
    back = sinks.read_staged_csv(spark, staged)
    r1 = back.where(F.col("staged_name") == "transformed_r1.csv")
    assert r1.count() == 2 and {r.remark for r in r1.collect()} == {"a, b"}
    r2 = {r.station_id for r in back.where(F.col("staged_name") == "transformed_r2.csv").collect()}
    assert r2 == {"s5", "  s6  "}
    q = spark.read.parquet(rejects)
    assert rows_of(q.select("file_name", "line_no", "reason")) == sorted([
        ("r1.csv", 3, "bad_color_id"), ("r1.csv", 4, "bad_date"),
        ("r1.csv", 6, "too_many_fields"), ("nodate.csv", None, "no_date_column")], key=repr)
    again = readings.clean_readings_job(lines, staged, rejects)
    assert again.count() == 0
    assert spark.read.parquet(rejects).count() == 4


def test_load_readings_job_loads_each_file_once(spark, scratch):
    lines = lines_df(spark, READINGS)
    table = f"{scratch}/warehouse"
    first = readings.load_readings_job(lines, table)
    assert first.count() == 4
    before = sorted(os.listdir(table))
    assert readings.load_readings_job(lines, table).count() == 0
    assert sorted(os.listdir(table)) == before
    more = dict(READINGS)
    more["r3.csv"] = ["date", "2024-03-01", "2024-03-01"]
    assert readings.load_readings_job(lines_df(spark, more), table).count() == 2
    assert spark.read.parquet(table).count() == 6


def test_partitioned_write_round_trip(spark, odd_dir, scratch):
    src = spark.read.parquet(os.path.join(odd_dir, "station_readings.parquet"))
    out = f"{scratch}/by_month"
    counts = readings.write_partitioned_readings(src, out)
    assert counts.agg(F.sum("n_rows")).first()[0] == src.count()
    back = spark.read.parquet(out).select(*src.columns)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    nulls = counts.where(F.col("year").isNull()).collect()
    assert [r.n_rows for r in nulls] == [src.where(F.col("date").isNull()).count()]


def test_prepare_listings_job_no_files_leaves_table(spark, scratch):
    cars = {"c1.csv": ["Brand,Model,Year,Doors,Price,Mileage", "A,m1,2016.0,4,1000,0",
                       "B,m2,x,2,2000,10", "C,m3,2019,4,3000,30"],
            "c2.csv": ["Brand,BRAND,Year", "A,B,2016"]}
    paths = (f"{scratch}/staged", f"{scratch}/cars", f"{scratch}/rejects")
    now = dt.datetime(2025, 1, 1, 12, 0)
    out = listings.prepare_listings_job(lines_df(spark, cars), *paths, now=now)
    got = {r.line_no: r for r in out.collect()}
    assert set(got) == {2, 4}
    assert got[2].year == 2016 and got[2].car_doors == 4 and got[2].price_per_mile == float("inf")
    assert got[4].price_per_mile == 100.0 and got[4].event_timestamp == now
    rej = spark.read.parquet(paths[2]).collect()
    assert {(r.file_name, r.line_no, r.reason, r.column) for r in rej} == {
        ("c1.csv", 3, "bad_value", "year"), ("c2.csv", None, "colliding_names", None)}
    empty = lines_df(spark, {"notes.txt": ["a,b", "1,2"]})
    again = listings.prepare_listings_job(empty, *paths, now=now)
    assert again.count() == 2


def test_materialize_job_versions_and_rerun(spark, scratch):
    rows = [(1, "s1", dt.date(2024, 1, 1), "07:00", 1, 10, 5.0),
            (2, "s1", dt.date(2024, 1, 2), "07:00", 2, 20, None),
            (3, "s2", dt.date(2024, 1, 1), "7:00", 3, 30, 7.0),
            (4, "s2", dt.date(2024, 3, 1), "07:00", 4, 40, 9.0)]
    readings_df = spark.createDataFrame(
        rows, "reading_id long, station_id string, date date, time string, "
              "pm25_color_id long, pm25_aqi long, pm25_value double")
    store = f"{scratch}/store"
    end1 = dt.datetime(2024, 2, 1)
    snap1 = {r.station_id: r for r in feature_store.materialize_job(readings_df, store, end1).collect()}
    assert snap1["s1"].pm25_aqi == 20 and snap1["s1"].pm25_value is None
    assert snap1["s2"].pm25_aqi == 30
    again = feature_store.materialize_job(readings_df, store, end1)
    assert again.count() == 2 and spark.read.parquet(f"{store}/runs").count() == 1
    end2 = dt.datetime(2024, 4, 1)
    snap2 = {r.station_id: r for r in feature_store.materialize_job(readings_df, store, end2).collect()}
    assert snap2["s2"].pm25_aqi == 40 and snap2["s1"].pm25_aqi == 20
    assert spark.read.parquet(f"{store}/runs").count() == 2


def test_copy_files_byte_identical(spark, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    payloads = {"a.csv": b"x,y\n1,2\n", "b.csv": bytes(range(256)) * 1000, "empty.csv": b""}
    for n, b in payloads.items():
        with open(f"{src}/{n}", "wb") as fh:
            fh.write(b)
    with open(f"{scratch}/dst-a.csv", "wb") as fh:
        fh.write(b"old")
    os.makedirs(f"{scratch}/dst")
    with open(f"{scratch}/dst/a.csv", "wb") as fh:
        fh.write(b"stale contents")
    pairs = spark.createDataFrame([(f"{src}/{n}", f"{scratch}/dst/{n}") for n in payloads],
                                  "source string, target string")
    manifest = {r.target: r for r in sinks.copy_files(pairs).collect()}
    for n, b in payloads.items():
        with open(f"{scratch}/dst/{n}", "rb") as fh:
            assert fh.read() == b
        assert manifest[f"{scratch}/dst/{n}"].size_bytes == len(b)
    assert sorted(os.listdir(f"{scratch}/dst")) == sorted(payloads)


def test_publish_staged_copies_every_part(spark, scratch):
    lines = lines_df(spark, READINGS)
    staged = f"{scratch}/staged"
    readings.clean_readings_job(lines, staged, f"{scratch}/rejects")
    manifest = readings.publish_staged(spark, staged, f"{scratch}/store").collect()
    assert manifest and all(r.status == "copied" for r in manifest)
    for r in manifest:
        src = r.source[len("file:"):] if r.source.startswith("file:") else r.source
        with open(src, "rb") as a, open(r.target, "rb") as b:
            assert a.read() == b.read()
    assert sorted(os.listdir(f"{scratch}/store/data")) == ["transformed_r1.csv",
                                                            "transformed_r2.csv"]


def test_publish_staged_replaces_whole_files(spark, scratch):
    rows = "source_file string, line_no long, v string"
    for values in (["a", "b", "c"], ["d"]):
        staged = spark.createDataFrame([("r.csv", i, v) for i, v in enumerate(values)], rows)
        sinks.write_staged_csv(staged, f"{scratch}/restaged")
        readings.publish_staged(spark, f"{scratch}/restaged", f"{scratch}/shop").collect()
        with open(f"{scratch}/shop/data/transformed_r.csv") as text:
            assert [line.strip().split(",")[-1] for line in text] == ["v", *values]


def test_join_files_keeps_one_header(spark, scratch):
    for name in "ab":
        with open(f"{scratch}/{name}.part", "w") as out:
            out.write(f"h\n{name}\n")
    pairs = spark.createDataFrame([([f"{scratch}/a.part", f"{scratch}/b.part"], f"{scratch}/ab.csv")],
                                  "sources array<string>, target string")
    assert sinks.join_files(pairs).first().size_bytes == 6
    with open(f"{scratch}/ab.csv") as text:
        assert text.read() == "h\na\nb\n"


def test_load_and_refresh_job(spark, scratch):
    files = {"r.csv": ["station_id,date,time,pm25_color_id,pm25_aqi,pm25_value",
                       "s1,2024-01-01,07:00,2,50,12.5", "s1,2024-01-02,07:00,4.0,90,40",
                       "s2,2024-01-01,7:00,,,", "s2,2024-01-01,25:00,1,1,1"]}
    lines = lines_df(spark, files)
    snap = readings.load_and_refresh_job(lines, f"{scratch}/wh", f"{scratch}/store",
                                         dt.datetime(2024, 6, 1))
    got = {r.station_id: r for r in snap.collect()}
    assert got["s1"].pm25_color_id == 4 and got["s1"].pm25_aqi == 90
    assert got["s2"].pm25_color_id is None
    assert spark.table("pm25_features").count() == 3
    again = readings.load_and_refresh_job(lines, f"{scratch}/wh", f"{scratch}/store",
                                          dt.datetime(2024, 6, 1))
    assert again.count() == 2 and spark.read.parquet(f"{scratch}/wh").count() == 4
