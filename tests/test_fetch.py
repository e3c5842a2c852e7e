"""Executor-side fetching and downloading over file:// URLs, and strict CSV re-reads."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from driftwood.sources import fetch, sinks


def test_fetch_pages_decodes_utf8_and_reports_errors(spark, scratch):
    # Made-up page bodies for the test.
    with open(f"{scratch}/p1.html", "wb") as fh:
        fh.write("<a href='x.csv'>ข้อมูล</a>".encode())
    with open(f"{scratch}/p2.html", "wb") as fh:
        fh.write(b"<p>\xff broken</p>")
    urls = spark.createDataFrame([(f"file://{scratch}/p1.html",), (f"file://{scratch}/p2.html",),
                                  (f"file://{scratch}/missing.html",)], "url string")
    got = {r.url.rsplit("/", 1)[-1]: r for r in fetch.fetch_pages(urls).collect()}
    assert got["p1.html"].http_status == 200 and "ข้อมูล" in got["p1.html"].html
    assert got["p2.html"].html == "<p>� broken</p>"
    assert got["missing.html"].http_status is None and got["missing.html"].error


def test_download_files_saves_bodies_atomically(spark, scratch):
    src = f"{scratch}/remote"
    os.makedirs(src)
    body = b"date,station_id\n2024-01-01,s1\n" * 1000
    with open(f"{src}/a.csv", "wb") as fh:
        fh.write(body)
    links = spark.createDataFrame([("a.csv", f"file://{src}/a.csv"),
                                   ("gone.csv", f"file://{src}/gone.csv")],
                                  "file_name string, url string")
    landing = f"{scratch}/landing"
    manifest = {r.file_name: r for r in fetch.download_files(links, landing).collect()}
    assert manifest["a.csv"].size_bytes == len(body) and manifest["a.csv"].http_status == 200
    assert manifest["gone.csv"].path is None and manifest["gone.csv"].error
    with open(f"{landing}/a.csv", "rb") as fh:
        assert fh.read() == body
    assert sorted(os.listdir(landing)) == ["a.csv"]


def test_read_csv_strict_types_gzip_and_failfast(spark, scratch):
    rows = spark.createDataFrame([("f.csv", 2, "A, b", 2016, 1.5), ("f.csv", 3, 'q"t', None, 2.0)],
                                 "source_file string, line_no long, brand string, year long, "
                                 "engine_size double")
    sinks.write_staged_csv(rows, f"{scratch}/staged", compression="gzip")
    back = sinks.read_csv_strict(spark, f"{scratch}/staged")
    types = dict(back.dtypes)
    assert types["year"] == "int" and types["engine_size"] == "double"
    got = {r.line_no: r for r in back.collect()}
    assert got[2].brand == "A, b" and got[3].brand == 'q"t' and got[3].year is None
    bad = f"{scratch}/bad"
    os.makedirs(bad)
    with gzip.open(f"{bad}/x.csv.gz", "wt") as fh:
        fh.write('a,b\n1,2\n3,4,5\n')
    with pytest.raises(Exception):
        sinks.read_csv_strict(spark, bad).where(F.lit(True)).collect()


def test_download_rerun_skips_landed_files(spark, scratch):
    src = f"{scratch}/remote"
    os.makedirs(src)
    with open(f"{src}/a.csv", "wb") as fh:
        fh.write(b"x\n")
    links = spark.createDataFrame([("a.csv", f"file://{src}/a.csv")], "file_name string, url string")
    landing = f"{scratch}/landing"
    first = fetch.download_files(links, landing).first()
    assert first.http_status == 200 and first.error is None
    with open(f"{src}/a.csv", "wb") as fh:
        fh.write(b"changed upstream\n")
    again = fetch.download_files(links, landing).first()
    assert again.error == "already landed" and again.size_bytes == 2
    with open(f"{landing}/a.csv", "rb") as fh:
        assert fh.read() == b"x\n"


def test_types_are_inferred_per_file(spark, scratch):
    a = spark.createDataFrame([("a.csv", 2, "1", "2.5"), ("a.csv", 3, "2", "3")],
                              "source_file string, line_no long, x string, y string")
    b = spark.createDataFrame([("b.csv", 2, "x1", None), ("b.csv", 3, "3", None)],
                              "source_file string, line_no long, x string, y string")
    sinks.write_staged_csv(a.unionByName(b), f"{scratch}/staged")
    got = {(r.staged_name, r.column_name): r.type
           for r in sinks.staged_column_types(spark, f"{scratch}/staged").collect()}
    assert got[("transformed_a.csv", "x")] == "bigint"
    assert got[("transformed_a.csv", "y")] == "double"
    assert got[("transformed_b.csv", "x")] == "string"
    assert got[("transformed_b.csv", "y")] == "string"
    assert got[("transformed_a.csv", "source_file")] == "string"
