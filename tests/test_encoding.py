"""Category encoders, feature moments, scaling and the hold-out split."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from driftwood.operators import encoding, features
from driftwood.plans import car_features

COLS = ["brand"]


def _labels(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "listing_id long, brand string")


def test_label_codes_sort_by_code_point(spark):
    df = _labels(spark, ["b", "B", "a", "b", "ก", None])
    got = {r.label: r.code for r in encoding.label_codes(df, COLS).collect()}
    assert got == {"B": 0, "a": 1, "b": 2, "ก": 3}


def test_frequency_codes_most_common_first(spark):
    df = _labels(spark, ["b", "B", "a", "b", "ก", None])
    got = {r.label: (r.code, r.n) for r in encoding.frequency_codes(df, COLS).collect()}
    assert got == {"b": (0, 2), "B": (1, 1), "a": (2, 1), "ก": (3, 1)}


def test_vocabulary_keeps_exact_labels(spark):
    df = _labels(spark, ["Aurex", "Aurex ", "aurex", "Aurex"])
    got = sorted(r.label for r in encoding.category_vocabulary(df, COLS).collect())
    assert got == ["Aurex", "Aurex ", "aurex"]


def test_encode_strict_unseen_and_decode(spark):
    train = _labels(spark, ["x", "y", None])
    codes = encoding.label_codes(train, COLS)
    enc = encoding.encode(train, codes, COLS)
    assert sorted((r.brand for r in enc.collect()), key=lambda v: (v is None, v)) == [0, 1, None]
    back = encoding.decode(enc, codes, {"brand": "brand_name"})
    assert sorted((r.brand_name or "") for r in back.collect()) == ["", "x", "y"]
    later = _labels(spark, ["x", "z"])
    with pytest.raises(Exception, match="unseen label"):
        encoding.encode(later, codes, COLS).collect()
    kept = encoding.encode(later, codes, COLS, strict=False, unseen_code=True)
    assert sorted(r.brand for r in kept.collect()) == [0, 2]


def test_feature_moments_population_deviation(spark):
    rows = [(i, "a", "m", 2024 - v, 1.0, "Petrol", "Manual", 100, 4, 1, 1000)
            for i, v in enumerate([1, 2, 3, 6, 3])]
    df = spark.createDataFrame(rows, "listing_id long, brand string, model string, year long, "
                                     "engine_size double, fuel_type string, transmission string, "
                                     "mileage long, car_doors long, owner_count long, price long")
    m = {r.feature: (r.mean, r.std) for r in car_features.feature_moments(df).collect()}
    assert m["car_age"][0] == pytest.approx(4.0) and m["car_age"][1] == pytest.approx(1.67332, 1e-5)
    assert m["brand"] == (0.0, 0.0)
    scaled = car_features.scale_features(df).collect()
    assert all(r.scaled[0] == 0.0 and r.scaled[3] == 0.0 for r in scaled)


def test_assemble_nulls_unusable_rows(spark):
    rows = [(1, "a", "m", 2020, 1.0, "Petrol", "Manual", 100, 4, 1, 1000),
            (2, "a", "m", 2026, 1.0, "Petrol", "Manual", 100, 4, 1, 1000),
            (3, "a", "m", 2020, None, "Petrol", "Manual", 100, 4, 1, 1000)]
    df = spark.createDataFrame(rows, "listing_id long, brand string, model string, year long, "
                                     "engine_size double, fuel_type string, transmission string, "
                                     "mileage long, car_doors long, owner_count long, price long")
    got = {r.listing_id: r.features for r in car_features.assemble_features(df).collect()}
    assert got[1] == [0.0, 0.0, 5.0, 1.0, 0.0, 0.0, 100.0, 16.67, 4.0, 1.0]
    assert got[2] is None and got[3] is None


def test_holdout_split_is_a_function_of_the_key(spark):
    ids = spark.range(0, 200000).withColumnRenamed("id", "listing_id")
    a = ids.repartition(7).select("listing_id", features.holdout_side(F.col("listing_id")).alias("s"))
    b = ids.coalesce(1).select("listing_id", features.holdout_side(F.col("listing_id")).alias("s"))
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("s") == "test").count() / 200000
    assert math.isclose(share, 0.2, abs_tol=0.01)
    odd = spark.createDataFrame([(v,) for v in [-5, 0, 2**40, -(2**62)]], "listing_id long")
    assert {r.s for r in odd.select(features.holdout_side(F.col("listing_id")).alias("s"))
            .collect()} <= {"train", "test"}


def test_number_within_matches_sorted_ranks_across_partitions(spark):
    import random

    from driftwood.operators.ranking import number_within
    rng = random.Random(7)
    rows = [(g, f"l{rng.randrange(10**6):06d}-{i}", rng.randrange(5))
            for g in ["a", "b", "c"] for i in range(700)]
    df = spark.createDataFrame(rows, "g string, label string, n long").repartition(5)
    got = {(r.g, r.label): r.code for r in number_within(
        df, "g", [F.col("n").desc(), F.col("label").asc()]).collect()}
    want = {}
    for g in ["a", "b", "c"]:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        want.update({(g, r[1]): i for i, r in enumerate(members)})
    assert got == want
