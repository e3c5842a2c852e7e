"""Station records: the most frequent clean details, with fixed ties."""

from __future__ import annotations

import os

import pytest

from driftwood.plans import stations
from tests.helpers import rows_of, sql_rows

SCHEMA = ("station_id string, name_th string, name_en string, area_th string, area_en string, "
          "station_type string, lat double, long double")


def test_most_frequent_details(spark):
    nan = float("nan")
    rows = spark.createDataFrame([
        ("a", "ก  ข ", "Old  Town", None, "", "GROUND", 1.0, 2.0),
        ("a", "ก ข", " old town", None, " ", "MOBILE", 1.0, None),
        ("a", "ค", "Old Town", None, None, "GROUND", 1.0, nan),
        ("a", "ค", "old town", None, None, "MOBILE", 0.5, 9.0),
        ("A", None, None, None, None, None, nan, 2.0),
        (None, "x", "x", "x", "x", "x", 1.0, 1.0)], SCHEMA)
    assert rows_of(stations.station_directory(rows)) == [
        ("A", None, None, None, None, None, None, None),
        ("a", "ก ข", "Old Town", None, None, "GROUND", 0.5, 9.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables_equal_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = stations.station_directory(spark.read.parquet(f"{root}/station_readings.parquet"))
    assert rows_of(got) == sql_rows(root, ["station_readings"], stations.STATION_DIRECTORY_SQL)
