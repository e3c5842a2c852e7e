"""Strict reads with types per file, and warehouse rows replaced from revised files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
from collections import Counter

from driftwood.plans import feature_store, revisions
from driftwood.sources import table_log, typed_csv
from driftwood.sources.fetch import save_bodies
from tests.helpers import rows_of

# Made-up files: the same column is a number in one and text in another.
FILES = {
    "a.csv": 'x,y,event_timestamp\n1,2.5,2024-01-01 10:00:00\n2,inf,\n"3",,2024-01-02\n',
    "b.csv": 'x,y\n1,q\n4.0,"two\nlines, ""quoted"""\n',
    "same.csv": "x,y\n2.5,r\n",
    "short.csv": "x,y\n1\n",
    "header.csv": "x,y\n",
    "long.csv": "x,y\n1,2\n3,4,5\n6\n",
    "stamp.csv": "x,event_timestamp\n1,2024-01-01\n2,soon\n",
    "quote.csv": 'x\n"1\n',
}


def stored(spark, folder, files):
    bodies = spark.createDataFrame(list(files.items()), "file_name string, body string")
    names = save_bodies(bodies, folder)
    return spark.createDataFrame(names.collect(), "file_name string")


def test_each_file_has_its_types(spark, scratch):
    found = typed_csv.read_files(spark, scratch, stored(spark, scratch, FILES))
    files = {r.file_name: r for r in found.files.collect()}
    types = {name: [c.type for c in r.columns] for name, r in files.items() if not r.reason}
    assert types == {"a.csv": ["bigint", "double", "timestamp"], "b.csv": ["double", "string"], "same.csv": ["double", "string"],
                     "short.csv": ["bigint", "string"], "header.csv": ["string", "string"]}
    assert {name: (r.reason, r.line_no) for name, r in files.items() if r.reason} == {
        "long.csv": ("too_many_fields", 2), "stamp.csv": ("bad_timestamp", 2), "quote.csv": ("unclosed_quote", None)}
    assert len(typed_csv.typed_tables(found)) == 4
    records = {(r.file_name, r.line_no): r.record and json.loads(r.record) for r in typed_csv.typed_records(found).collect()}
    assert records["b.csv", 2] == {"x": 4.0, "y": 'two\nlines, "quoted"'}
    assert records["a.csv", 2] == {"x": 2, "y": "Infinity", "event_timestamp": None}
    assert records["short.csv", 1] == {"x": 1, "y": None} and records["long.csv", 2] is None


def test_empty_folder_of_files(spark, scratch):
    names = stored(spark, scratch, {"a.csv": "x\n1\n"}).limit(0)
    assert typed_csv.typed_records(typed_csv.read_files(spark, scratch, names)).count() == 0


def test_revised_files_replace_their_rows(spark, odd_dir, scratch):
    old = spark.read.parquet(os.path.join(odd_dir, "station_readings.parquet"))
    names = sorted(r.source_file for r in old.select("source_file").distinct().collect())[:3]
    head = "station_id,date,time,pm25_color_id,pm25_aqi,pm25_value,station_type,year\n"
    row = "s1,2030-1-2,07:00,4.0,5,6.5,GROUND,2030\n"
    bodies = {names[0]: head + row * 2, names[1]: head + row + row.replace("2030-1-2", "2030-1-42"),
              names[2]: head + row.replace("07:00", "07:00,x,y,z"), "other.csv": head + row}
    table = f"{scratch}/table"
    table_log.adopt(spark, table, os.path.join(odd_dir, "station_readings.parquet"))
    given = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    snapshot = spark.createDataFrame([("s1", dt.datetime(2031, 1, 1), 1, 1, 1.0), ("kept", dt.datetime(2031, 1, 1), 1, 1, 1.0)],
                                     feature_store.SNAPSHOT_SCHEMA)
    got = revisions.reload_revised(given, table, snapshot, f"{scratch}/one")

    shown = old.where(old.source_file == names[0]).select(*revisions.SHOWN).collect()
    want = {(*r, n, 0) for r, n in Counter(tuple(r) for r in shown).items()}
    want.add((names[0], "s1", dt.date(2030, 1, 2), "07:00", 4, 5, 6.5, 0, 2))
    assert {tuple(r) for r in got.collect()} == want
    now = table_log.read_table(spark, table)
    assert now.columns == [*old.columns, "year"]
    assert now.count() == old.count() - len(shown) + 2
    others = old.where(old.source_file != names[0])
    assert now.where("year is null").select(*old.columns).exceptAll(others).count() == 0
    failed = spark.read.parquet(f"{scratch}/one/failed/*")
    assert rows_of(failed) == [(names[1], "bad_value", 2), (names[2], "too_many_fields", 1)]
    features = {r.station_id: r for r in spark.read.parquet(f"{scratch}/one/features/*").collect()}
    assert features["s1"].event_timestamp == dt.datetime(2030, 1, 2, 7) and "kept" in features
    assert revisions.reload_revised(given, table, snapshot, f"{scratch}/two").count() == 0


def test_whole_staged_files_equal_csv_module(spark, data_root, scratch):
    staged = spark.read.parquet(os.path.join(data_root, "sf0.001", "staged_files.parquet"))
    bodies = {r.file_name: r.body for r in staged.collect() if r.file_name.endswith(".csv")}
    found = typed_csv.read_files(spark, scratch, stored(spark, scratch, bodies))
    failed = {r.file_name for r in found.files.where("reason is not null").collect()}
    counts = Counter(r.file_name for r in typed_csv.typed_records(found).where("reason is null").collect())
    for name, body in bodies.items():
        header, *rows = [r for r in csv.reader(io.StringIO(body)) if r]
        assert (name in failed) or counts[name] == len(rows)
        assert (name in failed) >= any(len(r) > len(header) for r in rows)
    assert len(failed) < len(bodies)
