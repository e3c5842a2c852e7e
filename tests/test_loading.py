"""Load runs on small made-up files: what they write, and that a rerun adds nothing."""

from __future__ import annotations

import datetime as dt
import os

from driftwood.plans import feature_store, loading
from driftwood.sources import sinks, table_log
from tests.helpers import lines_df, rows_of

FILES = {"a.csv": ["station_id,date,time,pm25_color_id,pm25_aqi,pm25_value", "s1,2024-01-01,07:00,2,50,12.5",
                   "s1,bad,07:00,2,50,12.5", "s2,2024-01-02,07:00,4,90,40"],
         "none.csv": ["station_id", "s9"], "empty.csv": ["date,station_id", "x,s9"]}
MORE = {"b.csv": ["date,station_id,time,pm25_aqi", "2024-01-03,s1,08:00,7", "2024-01-03,s1,08:00,7"]}
END = dt.datetime(2024, 6, 1)


def test_load_run(spark, scratch):
    table = f"{scratch}/warehouse"
    first = loading.load_readings(lines_df(spark, FILES), table, scratch, END)
    assert rows_of(first.select("source_file", "line_no")) == [("transformed_a.csv", 2), ("transformed_a.csv", 4)]
    with open(f"{scratch}/store/data/transformed_a.csv") as text:
        assert len(text.readlines()) == 3
    views = spark.read.parquet(f"{scratch}/features/views")
    assert [(r.feature_view, r.entity, r.entity_key) for r in views.collect()] == [("pm25_features", "station", "station_id")]
    assert spark.table("pm25_features").count() == 2
    assert loading.load_readings(lines_df(spark, FILES), table, scratch, END).count() == 0
    assert len(table_log.commits(spark, table)) == 1 and views.count() == 1
    later = loading.load_readings(lines_df(spark, FILES | MORE), table, scratch, dt.datetime(2024, 7, 1))
    assert rows_of(later.select("source_file", "line_no")) == [("transformed_b.csv", 2), ("transformed_b.csv", 3)]
    assert table_log.read_table(spark, table).count() == 4
    runs = spark.read.parquet(f"{scratch}/features/runs").orderBy("end_ts").collect()
    assert [r.end_ts for r in runs] == [END, dt.datetime(2024, 7, 1)]
    # The second run looks at readings after the first one's end only.
    assert {r.station_id: r.pm25_aqi for r in spark.read.parquet(runs[1].snapshot).collect()} == {"s1": 50, "s2": 90}


def test_rejects_are_stored_and_the_rest_loaded(spark, scratch):
    table, rejects = f"{scratch}/warehouse", f"{scratch}/rejects"
    for _ in range(2):
        got = loading.load_good_readings(lines_df(spark, FILES), table, rejects)
        assert rows_of(got) == sorted([("a.csv", 3, "bad_date"), ("empty.csv", 2, "bad_date"),
                                       ("none.csv", None, "no_date_column")], key=repr)
        assert table_log.read_table(spark, table).count() == 2
    cars = {"c.csv": ["Brand,Year", "A,2016", "B,x", "C,2017,4"], "notes.txt": ["a", "b"]}
    got = loading.load_good_listings(lines_df(spark, cars), f"{scratch}/cars")
    assert rows_of(got) == [("c.csv", 3, "bad_value", "year"), ("c.csv", 4, "too_many_fields", None)]
    none = loading.load_good_listings(lines_df(spark, {"d.csv": ["Brand", "A"]}), f"{scratch}/more")
    assert none.count() == 0
    assert [r.brand for r in sinks.read_current(spark, f"{scratch}/cars/listings").collect()] == ["A"]


def test_harvest_saves_new_files(spark, scratch):
    # Made-up catalogue page and answers.
    html = "<a href='a.csv'>a</a><a href='b.csv'>b</a><a href='gone.csv'>c</a><a href='err.csv'>d</a>"
    pages = spark.createDataFrame([(1, "https://x.org/p", END, 200, html)],
                                  "page_id long, url string, fetched_at timestamp, http_status long, html string")
    listing = spark.createDataFrame([("landing", "b.csv")], "folder string, file_name string")
    answers = spark.createDataFrame([(f"https://x.org/{n}.csv", s, f"é{n}") for n, s in [("a", 200), ("b", 200), ("err", 404)]],
                                    "url string, http_status long, body string")
    got = loading.harvest(pages, listing, answers, f"{scratch}/landing")
    assert {r.file_name for r in got.collect()} == {"a.csv", "gone.csv", "err.csv"}
    assert os.listdir(f"{scratch}/landing") == ["a.csv"]
    with open(f"{scratch}/landing/a.csv", encoding="utf-8") as text:
        assert text.read() == "éa"


def test_publish_replaces_by_name(spark, scratch):
    listing = spark.createDataFrame([("transformed", "t.csv", 2), ("transformed", "t.bak", 2), ("landing", "l.csv", 1),
                                     ("transformed", "gone.csv", 5)], "folder string, file_name string, size_bytes long")
    for text in ("old text", "new"):
        bodies = spark.createDataFrame([("t.csv", text), ("t.bak", "x"), ("late.csv", "x")], "file_name string, body string")
        plan = loading.publish_files(listing, bodies, scratch)
        assert rows_of(plan) == [("gone.csv", "data/gone.csv", 5), ("t.csv", "data/t.csv", 2)]
        assert os.listdir(f"{scratch}/data") == ["t.csv"]
        with open(f"{scratch}/data/t.csv") as stored:
            assert stored.read() == text


def test_snapshot_goes_on_from_history(spark, scratch):
    readings = spark.createDataFrame(
        [(1, "s1", dt.date(2024, 1, 1), "07:00", 1, 10, 5.0), (2, "s2", dt.date(2024, 3, 1), "07:00", 4, 40, 9.0)],
        "reading_id long, station_id string, date date, time string, pm25_color_id long, pm25_aqi long, pm25_value double")
    snapshot = spark.createDataFrame([("s3", dt.datetime(2023, 1, 1), 1, 1, 1.0)], feature_store.SNAPSHOT_SCHEMA)
    history = spark.createDataFrame([("pm25_features", "success", dt.datetime(2024, 2, 1)), ("pm25_features", "failed", END)],
                                    "feature_view string, status string, end_ts timestamp")
    for _ in range(2):
        got = feature_store.materialize_job(readings, scratch, END, snapshot=snapshot, history=history)
        assert {r.station_id for r in got.collect()} == {"s2", "s3"}
    runs = spark.read.parquet(f"{scratch}/runs").collect()
    assert [(r.start_ts, r.end_ts, r.status) for r in runs] == [(dt.datetime(2024, 2, 1), END, "success")]
