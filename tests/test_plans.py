"""Plan shape: native expressions in the hot paths, pushed filters, no single-task exchange."""

from __future__ import annotations

import contextlib
import io
import os

from driftwood.operators import features
from driftwood.plans import car_features, feature_store, listings, readings
from tests.helpers import lines_df


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _no_python(plan: str) -> bool:
    return not any(k in plan for k in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"))


def test_cleaning_path_is_native(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "reading_lines.parquet"))
    plan = _plan(readings.clean_readings_full(lines))
    assert _no_python(plan) and "SinglePartition" not in plan


def test_feature_paths_are_native(spark, small_dir):
    cars = spark.read.parquet(os.path.join(small_dir, "car_listings.parquet"))
    plan = _plan(car_features.assemble_features(cars))
    assert _no_python(plan) and "SinglePartition" not in plan
    sr = spark.read.parquet(os.path.join(small_dir, "station_readings.parquet"))
    plan = _plan(feature_store.latest_reading_per_station(sr))
    assert _no_python(plan)


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    sr = spark.read.parquet(os.path.join(small_dir, "station_readings.parquet"))
    plan = _plan(readings.daily_band_counts(sr))
    assert "PushedFilters: [IsNotNull(date)]" in plan
    assert "ReadSchema: struct<date:date,pm25_color_id:bigint>" in plan


def test_a_filter_on_clean_car_lines_does_not_find_their_cells_again(spark):
    lines = lines_df(spark, {"cars.csv": ["brand,year,price", "Kia,2018.0,9000", "Kia,old,9000"]})
    rows = listings.prepare_listings(lines)
    assert [(r.brand, r.year, r.price) for r in rows.collect()] == [("Kia", 2018, 9000)]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # A cell's place is looked up to test that it exists and to take its text.
    assert 0 < plan.count("array_position") <= 2 * len(listings.LISTING_SCHEMA)


def test_scaling_works_out_the_features_of_a_row_once(spark):
    rows = spark.createDataFrame([(3.0, 5.0), (None, 5.0), (float("inf"), 5.0)], "a double, b double")
    scaled = rows.select(features.scale_array(features.feature_array(["a", "b"]), [(1.0, 4.0), (5.0, 0.0)]).alias("x"))
    assert [r.x for r in scaled.collect()] == [[0.5, 0.0], None, None]
    assert scaled._jdf.queryExecution().optimizedPlan().toString().lower().count("isnan") == 2
