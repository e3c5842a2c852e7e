"""Statistics kept per car file give the codes and moments of a fit over all files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from driftwood.operators import encoding, features
from driftwood.plans import listings
from driftwood.sources import sinks, table_log
from driftwood.streaming import statistics
from tests.helpers import lines_df, rows_of

HEADER = "brand,model,year,engine_size,fuel_type,transmission,mileage,doors,owner_count,price"
JANUARY = [HEADER, "Kia,Rio,2018,1.4,Petrol,Manual,40000,5,1,9000", "Kia,Rio,2018,1.4,Petrol,Manual,40000,5,1,9000",
           "Volvo,V60,2020,2.0,Diesel,Automatic,30000,5,2,25000", "Saab,900,1990,2.0,Petrol,Manual,,3,4,1500"]
# New labels before and after the known ones.
FEBRUARY = [HEADER, "Audi,A4,2019,2.0,Diesel,Automatic,50000,4,1,21000", "Zastava,Yugo,1988,1.1,Petrol,Manual,90000,3,6,800"]


def _whole_fit(lines):
    rows = listings.prepare_listings(lines).cache()
    codes = encoding.label_codes(rows)
    cars = features.with_car_features(encoding.encode(rows, codes)).cache()
    return features.feature_moments(cars), codes, cars.where(features.usable() & F.col("price").isNotNull()).count()


def _check(got, lines):
    moments, _, n = _whole_fit(lines)
    want = {r.feature: (n, r["mean"], r["std"]) for r in moments.collect()}
    found = {r.feature: (r.n, r["mean"], r["std"]) for r in got.collect()}
    assert found.keys() == want.keys()
    for name, values in want.items():
        assert found[name] == pytest.approx(values, rel=1e-9), name


def test_refreshes_equal_a_fit_over_all_files(spark, scratch):
    first, second = (lines_df(spark, {name: lines}) for name, lines in (("jan.csv", JANUARY), ("feb.csv", FEBRUARY)))
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    first.write.parquet(f"{landing}/a")
    _check(statistics.refresh_model_statistics(spark, landing, root), first)
    second.write.parquet(f"{landing}/b")
    got = statistics.refresh_model_statistics(spark, landing, root)
    both = first.unionByName(second)
    _check(got, both)
    codes = spark.read.parquet(sinks.current_version_path(spark, f"{root}/codes"))
    assert rows_of(codes.select("column_name", "label", "code")) == rows_of(_whole_fit(both)[1].select("column_name", "label", "code"))
    # Neither a restart nor a known name that lands again changes anything.
    versions = sinks.current_version_path(spark, f"{root}/moments")
    lines_df(spark, {"jan.csv": FEBRUARY}).write.parquet(f"{landing}/c")
    assert rows_of(statistics.refresh_model_statistics(spark, landing, root)) == rows_of(got)
    assert sinks.current_version_path(spark, f"{root}/moments") == versions
    assert len(table_log.commits(spark, f"{root}/statistics")) == 2


def test_a_file_counts_once_if_a_run_stopped_before_its_record(spark, scratch):
    lines = lines_df(spark, {"jan.csv": JANUARY})
    rows = statistics.file_statistics(listings.prepare_listings(lines))
    names = lines.select(F.col("file_name").alias("name")).distinct()
    table_log.append_files(rows, names, f"{scratch}/out/statistics")
    lines.write.parquet(f"{scratch}/landing/a")
    _check(statistics.refresh_model_statistics(spark, f"{scratch}/landing", f"{scratch}/out"), lines)


def test_no_cars_give_counts_of_zero(spark, scratch):
    lines_df(spark, {"empty.csv": [HEADER]}).write.parquet(f"{scratch}/landing/a")
    got = statistics.refresh_model_statistics(spark, f"{scratch}/landing", f"{scratch}/out").collect()
    assert {(r.feature, r.n, r["mean"], r["std"]) for r in got} == {(c, 0, None, None) for c in features.FEATURES}


def test_odd_files_in_any_grouping(spark, odd_dir, scratch):
    lines = spark.read.parquet(os.path.join(odd_dir, "car_listing_lines.parquet"))
    drop = F.pmod(F.xxhash64("file_name"), F.lit(3))
    lines.withColumn("drop", drop).write.partitionBy("drop").parquet(f"{scratch}/landing")
    _check(statistics.refresh_model_statistics(spark, f"{scratch}/landing", f"{scratch}/out", max_files_per_trigger=1), lines)
