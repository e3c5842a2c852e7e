"""The whole ingest over catalogue pages and files made up for the test."""

from __future__ import annotations

import datetime as dt

from driftwood.plans import ingest, readings
from driftwood.sources import sinks

PAGE = "".join(f'<a href="/f/{n}.csv">x</a>' for n in ("good", "open", "gone", "old"))
GOOD = ('\ufeffstation_id,area_en,date,time,pm25_color_id\r\n01t,"Two\r\nlines, ""quoted""",2024-03-07,01:00,2\r\n'
        '\r\n02t,NA,2024-13-01,01:00,1\r\n03t,Plain,2024-3-8,02:00,4')


def test_ingest_catalogue(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)
    pages = spark.createDataFrame([(1, "https://a.example/p", day, 200, PAGE)],
                                  "page_id long, url string, fetched_at timestamp, http_status long, html string")
    listing = spark.createDataFrame([], "folder string, file_name string")
    answers = spark.createDataFrame(
        [(f"https://a.example/f/{n}.csv", status, body) for n, status, body in (
            ("good", 200, GOOD), ("open", 200, 'station_id,date\n01t,"2024-01-01\n'), ("gone", 404, GOOD),
            ("old", 200, GOOD))], "url string, http_status long, body string")
    loaded = spark.createDataFrame([("transformed_old.csv",)], "source_file string")
    warehouse = spark.createDataFrame([], readings.WAREHOUSE_SCHEMA).unionByName(loaded, allowMissingColumns=True)
    snapshot = spark.createDataFrame([], "station_id string, event_timestamp timestamp, pm25_color_id long,"
                                         " pm25_aqi long, pm25_value double")
    runs = spark.createDataFrame([], "feature_view string, status string, end_ts timestamp")

    def run():
        return ingest.ingest_catalogue(pages, listing, answers, warehouse, snapshot, runs, str(tmp_path)).collect()

    assert sorted((r.source_file, r.record_no, r.station_id, r.area_en, r.day, r.pm25_category) for r in run()) == [
        ("transformed_good.csv", 1, "01t", 'Two\r\nlines, "quoted"', 7, "Moderate"),
        ("transformed_good.csv", 3, "03t", "Plain", 8, "Very High")]
    rejects = sinks.read_quarantine(spark, f"{tmp_path}/rejects").collect()
    assert {(r.file_name, r.line_no, r.reason) for r in rejects} == {
        ("good.csv", 2, "bad_date"), ("open.csv", None, "unclosed_quote")}
    assert sinks.read_current(spark, f"{tmp_path}/features").count() == 2
    assert run() == []
    assert spark.read.parquet(f"{tmp_path}/readings").count() == 2
