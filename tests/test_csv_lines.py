"""Lenient CSV-line parsing against a brute-force reader built on the csv module."""

from __future__ import annotations

import csv

import pytest

from driftwood.plans import readings
from driftwood.functions.text import MISSING_TOKENS
from tests.helpers import lines_df

# Made-up drops for the test, with the odd shapes real files show.
FILES = {
    "a.csv": ["station_id,date,pm25_color_id,remark",
              "s1,2024-1-5,2,plain",
              's2,2024-01-06,3,"with, comma"',
              's3,2024-01-07,NA,"say ""hi"""',
              "",
              "s4,2024-01-08",
              "s5,2024-01-09,1,x,extra",
              "s1,2024-1-5,2,plain",
              "s6, 2024-01-10 ,-,  spaced  ",
              'ก,2024-02-29,4.0,"ไทย"'],
    "b.csv": ["date,station_id,date,pm25_color_id",
              "2024-03-01,s7,2024-03-02,5",
              "2024-03-01,s8,,"],
    "c.txt": ["station_id,date", "s9,2024-01-01"],
}


def brute_force(files):
    """Contract reader: header names mangled, blank and long lines dropped,
    short lines padded, missing tokens as None."""
    out = []
    for name, lines in files.items():
        header = next(csv.reader([lines[0]]))
        seen = {}
        names = []
        for h in header:
            k = seen.get(h, 0)
            names.append(h if k == 0 else f"{h}.{k}")
            seen[h] = k + 1
        for no, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            fields = next(csv.reader([line]))
            if len(fields) > len(names):
                continue
            fields += [None] * (len(names) - len(fields))
            for col, val in zip(names, fields):
                out.append((name, no, col, None if val is None or val in MISSING_TOKENS else val))
    return sorted(out, key=repr)


def test_read_csv_lenient_matches_brute_force(spark):
    got = sorted((tuple(r) for r in readings.read_csv_lenient(lines_df(spark, FILES)).collect()),
                 key=repr)
    assert got == brute_force(FILES)


def test_union_by_header_aligns_by_name(spark):
    df = readings.union_by_header(lines_df(spark, FILES))
    rows = {(r.file_name, r.line_no): r for r in df.collect()}
    assert rows[("b.csv", 2)].station_id == "s7" and rows[("b.csv", 2)].date == "2024-03-01"
    assert rows[("a.csv", 6)].pm25_color_id is None and rows[("a.csv", 6)].remark is None
    assert ("a.csv", 7) not in rows and ("a.csv", 5) not in rows
    assert rows[("a.csv", 3)].remark == "with, comma"
    assert rows[("a.csv", 4)].remark == 'say "hi"'
    assert rows[("a.csv", 9)].date == " 2024-01-10 " and rows[("a.csv", 9)].remark == "  spaced  "
    assert rows[("a.csv", 2)].lat is None


def test_split_rejects_reasons(spark):
    files = dict(FILES)
    files["nodate.csv"] = ["station_id,pm25_color_id", "s1,2"]
    files["bad.csv"] = ["date,pm25_color_id", "2024-01-01,red", "2024-02-30,1", "2024-01-01,2,3"]
    got = sorted((tuple(r) for r in readings.split_rejects(lines_df(spark, files)).collect()),
                 key=repr)
    assert got == sorted([
        ("a.csv", 7, "too_many_fields"), ("a.csv", 9, "bad_date"),
        ("bad.csv", 2, "bad_color_id"),
        ("bad.csv", 3, "bad_date"), ("bad.csv", 4, "too_many_fields"),
        ("nodate.csv", None, "no_date_column")], key=repr)


def test_clean_readings_rows(spark):
    df = readings.clean_readings(lines_df(spark, FILES))
    rows = {(r.source_file, r.line_no): r for r in df.collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 6), ("a.csv", 8),
                         ("a.csv", 10), ("b.csv", 2), ("b.csv", 3)}
    assert rows[("a.csv", 4)].pm25_category == "Very High"
    assert rows[("a.csv", 10)].pm25_category == "Very High"
    assert rows[("a.csv", 10)].pm25_color_id == "4.0"
    assert (rows[("a.csv", 2)].year, rows[("a.csv", 2)].month, rows[("a.csv", 2)].day) == (2024, 1, 5)


def test_file_quality_report_counts(spark):
    from driftwood.plans import quality
    files = dict(FILES)
    files["nodate.csv"] = ["station_id,pm25_color_id", "s1,2", "", "s2,3"]
    got = {r.file_name: r for r in quality.file_quality_report(lines_df(spark, files)).collect()}
    assert set(got) == {"a.csv", "b.csv", "nodate.csv"}
    a = got["a.csv"]
    assert (a.n_lines, a.n_blank, a.n_clean, a.n_too_many_fields, a.n_bad_date) == (9, 1, 6, 1, 1)
    n = got["nodate.csv"]
    assert (n.n_lines, n.n_blank, n.n_clean, n.n_no_date_column) == (3, 1, 0, 2)


@pytest.mark.parametrize("table", ["reading_lines", "car_listing_lines"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_read_csv_lenient_whole_tables(spark, data_root, folder, table):
    import os

    import pandas as pd
    path = os.path.join(data_root, folder, f"{table}.parquet")
    pdf = pd.read_parquet(path).sort_values(["file_name", "line_no"])
    want = []
    for name, grp in pdf.groupby("file_name"):
        nos = list(grp.line_no)
        # The brute-force reader numbers lines from 1; map back to the
        # file's own line numbers.
        for row in brute_force({name: list(grp.line)}):
            want.append((row[0], nos[row[1] - 1], row[2], row[3]))
    got = readings.read_csv_lenient(spark.read.parquet(path)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
