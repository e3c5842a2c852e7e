"""Scalar functions checked on small hand-made rows, odd values included."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math

from pyspark.sql import functions as F

from driftwood.functions.cars import car_age, mileage_per_year, price_per_mile, remaining_useful_life
from driftwood.functions.dates import event_time, parse_strict_date, seconds_of_day
from driftwood.functions.numbers import number
from driftwood.functions.readings import pm25_category


def test_pm25_category_bands(spark):
    df = spark.createDataFrame([(v,) for v in [None, -1.0, 0.0, 1.9, 2.0, 2.5, 3.0, 3.99, 4.0, 5.0,
                                               float("nan")]], "c double")
    got = [r[0] for r in df.select(pm25_category(F.col("c"))).collect()]
    assert got == ["Very High", "Very Low", "Very Low", "Very Low", "Moderate", "Moderate",
                   "High", "High", "Very High", "Very High", "Very High"]
    other = df.select(pm25_category(F.col("c"), null_label="unknown")).first()[0]
    assert other == "unknown"


def test_parse_strict_date_examples(spark):
    cases = {
        "2024-1-5": dt.date(2024, 1, 5), "2024-02-29": dt.date(2024, 2, 29),
        "2024-02-30": None, "05/01/2024": None, "20240105": None, "2567-01-05": None,
        " 2024-01-05": None, "2024-01-05 ": None, "": None, None: None,
        "1677-09-22": dt.date(1677, 9, 22), "1677-09-21": None,
        "2262-04-11": dt.date(2262, 4, 11), "2262-04-12": None,
        "2024-01-05T00:00": None, "2023-13-01": None, "2023-001-01": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", parse_strict_date(F.col("t"))).collect()}
    assert got == cases


def test_event_time_formats(spark):
    rows = [(dt.date(2024, 3, 7), "07:00"), (dt.date(2024, 3, 7), "7:00"),
            (dt.date(2024, 3, 7), "07:00:00"), (dt.date(2024, 3, 7), "24:00"),
            (dt.date(2024, 3, 7), "7h"), (None, "07:00"), (dt.date(2024, 3, 7), None)]
    df = spark.createDataFrame(rows, "d date, t string")
    got = [r[0] for r in df.select(event_time(F.col("d"), F.col("t"))).collect()]
    seven = dt.datetime(2024, 3, 7, 7, 0)
    assert [g.replace(tzinfo=None) if g else None for g in got] == [seven, seven, seven,
                                                                     None, None, None, None]


def test_car_arithmetic_examples(spark):
    rows = [(23, 1986, 100), (49, 1986, 5), (1, 2018, 0), (10, 2026, 7), (0, 2026, 0),
            (-5, 2026, 3), (None, 2020, 1), (5, None, None), (0, 2000, 0), (0, 2000, -4)]
    df = spark.createDataFrame(rows, "mileage long, year long, price long")
    age = car_age(F.col("year"))
    out = df.select(age.alias("age"), mileage_per_year(F.col("mileage"), age).alias("mpy"),
                    remaining_useful_life(age).alias("rul"),
                    price_per_mile(F.col("price"), F.col("mileage")).alias("ppm")).collect()
    assert [r.age for r in out] == [39, 39, 7, -1, -1, -1, 5, None, 25, 25]
    assert out[0].mpy == 0.57 and out[1].mpy == 1.23 and out[2].mpy == 0.12
    assert out[3].mpy == math.inf and out[4].mpy is None and out[5].mpy == -math.inf
    assert out[6].mpy is None and out[7].mpy is None
    assert [r.rul for r in out] == [0, 0, 13, 21, 21, 21, 15, None, 0, 0]
    assert out[0].ppm == 100 / 23 and out[2].ppm == 0.0
    assert out[8].ppm is None and out[9].ppm == -math.inf


def test_broadcast_if_small_checks_rows_and_bytes(spark):
    from driftwood.operators.joins import broadcast_if_small, measured_size
    df = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "k long, v string")
    rows, size = measured_size(df)
    assert rows == 50 and size > 50 * 100

    def hinted(d):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            d.explain(True)
        return "strategy=broadcast" in out.getvalue()

    assert hinted(broadcast_if_small(df))
    assert not hinted(broadcast_if_small(df, max_rows=10))
    assert not hinted(broadcast_if_small(df, max_bytes=1000))


def test_numbers_have_no_type_suffix(spark):
    texts = ["2d", "2f", "2", " 4.0 ", "-1e3", ".5", "NaN", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(number(F.col("t")).alias("n")).collect()
    assert [r.n for r in rows] == [None, None, 2.0, 4.0, -1000.0, 0.5, None, None, None]


def test_reading_times_are_taken_apart_without_a_timestamp_parser(spark):
    cases = {"7:05": 25500, "07:05:09": 25509, "7:05:09": 25509, "23:59:59": 86399, "0:00": 0, "007:05": None, "7:5": None,
             "24:00": None, "12:60": None, "12:30:60": None, "12:30\n": None, " 12:30": None, "-1:30": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = df.select("t", seconds_of_day(F.col("t")).alias("s"))
    assert {r.t: r.s for r in got.collect()} == cases
    assert "gettimestamp" not in got._jdf.queryExecution().optimizedPlan().toString().lower()
