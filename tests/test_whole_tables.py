"""Cleaning and conforming over whole line tables against plain-Python versions
of the same rules (standard csv reader, regular expressions, datetime)."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import re

import pandas as pd
import pytest

from driftwood.functions.text import MISSING_TOKENS
from driftwood.plans import listings, readings

DATE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
LOW, HIGH = dt.date(1677, 9, 22), dt.date(2262, 4, 11)
FOLDERS = ["sf0.001", "odd"]


def _files(path):
    pdf = pd.read_parquet(path).sort_values(["file_name", "line_no"])
    return {n: list(zip(g.line_no, g.line)) for n, g in pdf.groupby("file_name")
            if n.endswith(".csv")}


def _parse(lines):
    header = next(csv.reader([lines[0][1]]))
    names, seen = [], {}
    for h in header:
        k = seen.get(h, 0)
        names.append(h if k == 0 else f"{h}.{k}")
        seen[h] = k + 1
    for no, line in lines[1:]:
        if line == "":
            yield no, names, None
            continue
        fields = next(csv.reader([line]))
        if len(fields) > len(names):
            yield no, names, "long"
            continue
        fields = fields + [None] * (len(names) - len(fields))
        yield no, names, {c: (None if v is None or v in MISSING_TOKENS else v)
                          for c, v in zip(names, fields)}


def _date(text):
    if text is None or not DATE.fullmatch(text):
        return None
    try:
        d = dt.date(*map(int, text.split("-")))
    except ValueError:
        return None
    return d if LOW <= d <= HIGH else None


def _number(text):
    try:
        return float(text)
    except (TypeError, ValueError):
        return None


def _band(c):
    if c is None or math.isnan(c):
        return "Very High"
    return "Very Low" if c < 2 else "Moderate" if c < 3 else "High" if c < 4 else "Very High"


def brute_readings(files):
    clean, rejects = [], []
    for name, lines in files.items():
        if "date" not in next(csv.reader([lines[0][1]])):
            rejects.append((name, None, "no_date_column"))
            continue
        for no, names, cells in _parse(lines):
            if cells is None:
                continue
            if cells == "long":
                rejects.append((name, no, "too_many_fields"))
                continue
            d = _date(cells["date"])
            if d is None:
                rejects.append((name, no, "bad_date"))
                continue
            has_color = "pm25_color_id" in names
            color = cells.get("pm25_color_id")
            if color is not None and _number(color) is None:
                rejects.append((name, no, "bad_color_id"))
                continue
            cat = _band(_number(color)) if has_color else None
            clean.append((name, no, cells.get("station_id"), d, d.year, d.month, d.day, color, cat))
    return clean, rejects


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_readings_and_rejects_whole_table(spark, data_root, folder):
    path = os.path.join(data_root, folder, "reading_lines.parquet")
    clean, rejects = brute_readings(_files(path))
    lines = spark.read.parquet(path)
    got = readings.clean_readings(lines).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(clean, key=repr)
    got_rejects = readings.split_rejects(lines).collect()
    assert sorted(map(tuple, got_rejects), key=repr) == sorted(rejects, key=repr)


SCHEMA = [c for c, _ in listings.LISTING_SCHEMA]
KINDS = dict(listings.LISTING_SCHEMA)


def _whole(text):
    v = _number(text)
    if v is None or math.isinf(v) or math.isnan(v) or v != math.floor(v):
        return None
    return int(v)


def brute_listings(files):
    rows, rejects = [], []
    for name, lines in files.items():
        header = [h.lower() for h in next(csv.reader([lines[0][1]]))]
        header = ["car_doors" if h == "doors" else h for h in header]
        if len(set(header)) != len(header):
            continue
        renamed = [(lines[0][0], ",".join(f'"{h}"' for h in header))] + lines[1:]
        for no, _names, cells in _parse(renamed):
            if cells is None:
                continue
            if cells == "long":
                rejects.append((name, no, "too_many_fields", None))
                continue
            typed, failed = {}, None
            for c in SCHEMA:
                t = cells.get(c)
                v = t if KINDS[c] == "string" or t is None else (
                    _whole(t) if KINDS[c] == "long" else _number(t))
                if t is not None and v is None and failed is None:
                    failed = c
                typed[c] = v
            if failed:
                rejects.append((name, no, "bad_value", failed))
                continue
            p, m = typed["price"], typed["mileage"]
            ppm = None if p is None or m is None or (p == 0 and m == 0) else (
                math.copysign(math.inf, p) if m == 0 else p / m)
            rows.append((name, no, *[typed[c] for c in SCHEMA], ppm))
    return rows, rejects


@pytest.mark.parametrize("folder", FOLDERS)
def test_prepare_listings_and_rejects_whole_table(spark, data_root, folder):
    path = os.path.join(data_root, folder, "car_listing_lines.parquet")
    rows, rejects = brute_listings(_files(path))
    lines = spark.read.parquet(path)
    got = listings.prepare_listings(lines, dt.datetime(2025, 1, 1)).drop("event_timestamp")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)
    got_rejects = listings.listing_rejects(lines).collect()
    assert sorted(map(tuple, got_rejects), key=repr) == sorted(rejects, key=repr)


UNION_COLUMNS = readings.READING_COLUMNS


@pytest.mark.parametrize("folder", FOLDERS)
def test_union_by_header_and_dates_whole_table(spark, data_root, folder):
    path = os.path.join(data_root, folder, "reading_lines.parquet")
    pdf = pd.read_parquet(path).sort_values(["file_name", "line_no"])
    wide, dated = [], []
    for name, grp in pdf.groupby("file_name"):
        lines = list(zip(grp.line_no, grp.line))
        for no, _names, cells in _parse(lines):
            if cells is None or cells == "long":
                continue
            wide.append((name, no, *[cells.get(c) for c in UNION_COLUMNS]))
            d = _date(cells.get("date"))
            if d is not None:
                dated.append((name, no, cells.get("date"), d))
    lines_df = spark.read.parquet(path)
    got = readings.union_by_header(lines_df).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(wide, key=repr)
    got_dates = readings.parse_reading_dates(lines_df).collect()
    assert sorted(map(tuple, got_dates), key=repr) == sorted(dated, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalise_listing_headers_whole_table(spark, data_root, folder):
    path = os.path.join(data_root, folder, "car_listing_lines.parquet")
    pdf = pd.read_parquet(path).sort_values(["file_name", "line_no"])
    want = []
    for name, grp in pdf.groupby("file_name"):
        raw = next(csv.reader([grp.line.iloc[0]]))
        norm = ["car_doors" if h.lower() == "doors" else h.lower() for h in raw]
        collides = len(set(norm)) != len(norm)
        want += [(name, i, r, n, collides) for i, (r, n) in enumerate(zip(raw, norm))]
    got = listings.normalise_listing_headers(spark.read.parquet(path)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
