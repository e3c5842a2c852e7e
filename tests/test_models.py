"""Forest jobs: quality bounds, NULL scores for unusable rows, and exact reloads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from driftwood.operators import encoding, features
from driftwood.plans import car_features, models
from driftwood.sources import sinks


@pytest.fixture(scope="module")
def cars(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "car_listings.parquet")).cache()


def _median_error_share(scored, pred):
    judged = scored.where(F.col("price").between(1000, 100000) & F.col(pred).isNotNull())
    row = judged.select(F.percentile_approx(F.abs(F.col(pred) - F.col("price")), 0.5).alias("e"),
                        F.percentile_approx("price", 0.5).alias("m")).first()
    return row.e / row.m


def test_training_has_few_partitions_for_each_task_slot(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        train = models.stable_order(spark.range(1000), ["id"]).persist()
        assert train.count() == 1000
        assert train.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism
        train.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_price_model_quality_nulls_and_reload(spark, cars, scratch):
    out = models.price_model_job(cars, f"{scratch}/model", f"{scratch}/pred")
    assert out.count() == cars.count()
    scored = out.join(cars.select("listing_id", "price"), "listing_id")
    assert _median_error_share(scored, "predicted_price") <= 0.15
    usable = car_features.encoded_features(cars).select(
        "listing_id", features.usable().alias("ok"))
    bad = scored.join(usable, "listing_id").where(~F.col("ok") & F.col("predicted_price").isNotNull())
    assert bad.count() == 0
    again = models.score_prices(models.load(spark, f"{scratch}/model"), cars).select(
        "listing_id", F.col("predicted_price").alias("again"))
    diff = again.join(out, "listing_id").where(~F.col("predicted_price").eqNullSafe(F.col("again")))
    assert diff.count() == 0


def test_life_holdout_leak_makes_error_small(spark, cars):
    rep = models.holdout_evaluation(cars, models.LIFE).first()
    assert rep.mae <= 0.5 and rep.mae < rep.baseline_mae
    assert rep.n_train > 0 and rep.n_test > 0


def test_draft_unit_reload_is_identical(spark, cars, scratch):
    out = models.draft_unit_job(cars, models.PRICE, f"{scratch}/unit", f"{scratch}/pred")
    reloaded = models.score_draft_unit(models.load_draft_unit(spark, f"{scratch}/unit"), cars).select(
        "listing_id", F.col("predicted_price").alias("again"))
    diff = reloaded.join(out, "listing_id").where(
        ~F.col("predicted_price").eqNullSafe(F.col("again")))
    assert diff.count() == 0
    scored = out.join(cars.select("listing_id", F.col("price")), "listing_id")
    assert _median_error_share(scored, "predicted_price") <= 0.15


def test_saved_model_scores_later_listings_and_rejects_unseen_labels(spark, cars, scratch):
    cutoff = dt.datetime(2025, 1, 20)
    paths = [f"{scratch}/{name}" for name in ("model", "predictions", "rejects")]
    later = cars.where(F.col("event_timestamp") >= F.lit(cutoff))
    out = models.score_with_saved_model(cars, *paths, cutoff=cutoff)
    known = {c: {r[0] for r in cars.where(F.col("event_timestamp") < F.lit(cutoff)).select(c).distinct().collect()}
             for c in ("brand", "model", "fuel_type", "transmission")}
    rows = {r.listing_id: r for r in later.collect()}
    got = {r.listing_id: r for r in out.collect()}
    assert got.keys() == rows.keys()
    unseen = {(i, c, r[c]) for i, r in rows.items() for c in known if r[c] is not None and r[c] not in known[c]}
    assert unseen == {tuple(r) for r in spark.read.parquet(sinks.current_version_path(spark, paths[2])).collect()}
    for i, c, _ in unseen:
        assert got[i].predicted_price is None and (c not in ("brand", "model") or got[i][c] is None)
    assert all((got[i].brand_name, got[i].model_name) == (r.brand, r.model) for i, r in rows.items())
    assert _median_error_share(out.join(later.select("listing_id", "price"), "listing_id"), "predicted_price") <= 0.3
    with pytest.raises(encoding.UnseenLabelError, match="unseen label"):
        models.score_with_saved_model(cars, *[f"{p}-strict" for p in paths], cutoff=cutoff, on_unseen="fail")
    assert not os.path.exists(f"{paths[1]}-strict")


def test_asking_prices_are_judged_by_models_that_never_saw_the_car(cars):
    out = models.asking_price_check(cars).cache()
    assert out.count() == out.select("listing_id").distinct().count() == cars.count()
    ready = car_features.encoded_features(cars).select("listing_id", features.usable().alias("ok"))
    assert out.join(ready, "listing_id").where(F.col("ok") != F.col("estimated_price").isNotNull()).count() == 0
    assert _median_error_share(out, "estimated_price") <= 0.3  # few cars to learn from


def test_training_partitions_stay_small_as_rows_grow(spark):
    rows = spark.range(1000).withColumnRenamed("id", "listing_id")
    few = models.stable_order(rows, ["listing_id"], 1000).rdd.getNumPartitions()
    many = models.stable_order(rows, ["listing_id"], 1000, partition_rows=20).rdd.getNumPartitions()
    assert few <= 2 * spark.sparkContext.defaultParallelism and many == 50
