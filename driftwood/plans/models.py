"""Random-forest models for listing price and remaining useful life.

A fitted model is three artifacts, stored side by side and reloaded together:

* ``encoders``: the sorted-label codes of the four category columns,
* ``scaler``: mean and population deviation of each of the ten features,
* ``forest``: an MLlib random-forest regressor over the scaled features.

Scoring re-derives the features, encodes with the stored codes (an unseen
label fails the job or leaves its listing without a price), scales with the stored moments and predicts; rows with
a NULL or infinite feature get a NULL prediction.  Fitting and scoring are
distributed: two small aggregates fit the encoders and scaler, MLlib grows
the trees across executors, and scoring is a map-only pass plus broadcast
joins against the vocabulary.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.cars import DEFAULT_AS_OF_YEAR, remaining_useful_life
from driftwood.operators import encoding, features
from driftwood.operators.features import FEATURES
from driftwood.operators.joins import broadcast_if_small
from driftwood.session import ensure_checkpoint_root
from driftwood.sources import sinks

PRICE = "price"
LIFE = "remaining_useful_life"

# Forest settings: 100 trees, fixed seed, every feature tried at each split.
NUM_TREES = 100
MAX_DEPTH = 10
MAX_BINS = 64
SEED = 42
# Bounds of the per-task budget for node statistics in one pass over the
# data: deep forests grow many nodes per level, and a larger budget means
# fewer passes, but every concurrent task of an executor holds one.
MEMORY_MB_BOUNDS = (16, 512)
# Training rows of a partition at most: a task holds and reads them with a count for each tree.
PARTITION_ROWS = 1_000_000
# Rows used to judge the price model: plausible asking prices only.
PRICE_RANGE = (1000, 100000)
# Rank accuracy of the distributed median (relative error 1e-6 of the count).
MEDIAN_ACCURACY = 1_000_000

PRICE_OUTPUT = ["listing_id", "brand", "brand_name", "model", "model_name", "year",
                "mileage", "mileage_per_year", "predicted_price"]
LIFE_OUTPUT = ["listing_id", "brand", "brand_name", "model", "model_name", "year",
               "mileage", "predicted_car_age"]
REFRESH_SCHEMA = ("source_file string, line_no long, brand long, brand_name string, model long, "
                  "model_name string, year long, mileage long, mileage_per_year double, "
                  "predicted_price double")


@dataclass
class CarForest:
    """A fitted car model: encoders, scaler moments and forest."""
    target: str
    codes: DataFrame
    moments: list[tuple[float, float]]
    forest: RandomForestRegressionModel
    as_of: int = DEFAULT_AS_OF_YEAR


def with_target(df: DataFrame, target: str, as_of: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Add the learning target column when it is derived (remaining life)."""
    if target == LIFE:
        return df.withColumn(LIFE, remaining_useful_life(F.lit(as_of) - F.col("year")))
    return df


def prepared(listings: DataFrame, codes: DataFrame, target: str, strict: bool,
             as_of: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Listings with coded categories, derived features and the target."""
    enc = encoding.encode(listings, codes, strict=strict)
    return with_target(features.with_car_features(enc, as_of), target, as_of)


def training_rows(df: DataFrame, target: str) -> DataFrame:
    return df.where(features.usable() & features.is_finite(F.col(target)))


def _vector(moments: list[tuple[float, float]]):
    scaled = features.scale_array(features.feature_array(), moments)
    zeros = F.array(*[F.lit(0.0) for _ in FEATURES])
    return array_to_vector(F.coalesce(scaled, zeros))


def _size_mb(text: str | None, default_mb: int) -> int:
    if not text:
        return default_mb
    text = text.strip().lower()
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    if text[-1:] == "b":
        text = text[:-1]
    if text[-1:] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(int(text) / (1024 * 1024))


def memory_budget_mb(spark: SparkSession) -> int:
    """Per-task node-statistics budget: a quarter of each task's share of
    the executor heap (the driver's heap in local mode), within bounds."""
    conf = spark.sparkContext.getConf()
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        heap = _size_mb(conf.get("spark.driver.memory", None), 1024)
        cores = spark.sparkContext.defaultParallelism
    else:
        heap = _size_mb(conf.get("spark.executor.memory", None), 1024)
        cores = int(conf.get("spark.executor.cores", "1"))
    lo, hi = MEMORY_MB_BOUNDS
    return max(lo, min(hi, heap // max(1, cores) // 4))


def _forest(num_trees: int, max_depth: int, max_bins: int, seed: int,
            strategy: str = "all", label: str = "label",
            memory_mb: int = 256, cache_nodes: bool = True) -> RandomForestRegressor:
    """``cache_nodes`` keeps each row's node in each tree between passes, which takes
    about as much room as the training rows. The trees are the same without."""
    return RandomForestRegressor(numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
                                 seed=seed, featureSubsetStrategy=strategy,
                                 maxMemoryInMB=memory_mb, cacheNodeIds=cache_nodes,
                                 checkpointInterval=10, featuresCol="features",
                                 labelCol=label)


def stable_order(df: DataFrame, key: list[str], rows: int = 0, partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """Hash-partition by ``key`` and sort inside partitions, so the seeded
    bootstrap sees the same rows in the same places on every run with the
    same partition count.

    Each partition sends on statistics of all nodes that a pass grows, however
    few rows it has. So there are no more than two partitions for each task slot,
    unless these would have more than ``partition_rows`` of the table's ``rows``."""
    spark = df.sparkSession
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    return df.repartition(max(parts, -(-rows // partition_rows)), *key).sortWithinPartitions(*key)


def fit(listings: DataFrame, target: str = PRICE, num_trees: int = NUM_TREES,
        max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS, seed: int = SEED,
        as_of: int = DEFAULT_AS_OF_YEAR, key: list[str] | None = None,
        codes: DataFrame | None = None) -> CarForest:
    """Fit encoders, scaler and forest on ``listings``.

    ``codes`` defaults to the sorted-label codes of ``listings`` itself;
    ``key`` (default ``listing_id``) fixes the row order seen by the forest.
    """
    key = key or ["listing_id"]
    ensure_checkpoint_root(listings.sparkSession)
    codes = codes if codes is not None else encoding.label_codes(listings)
    codes = codes.persist(StorageLevel.MEMORY_AND_DISK)
    df = prepared(listings, codes, target, strict=False, as_of=as_of)
    train = training_rows(df, target).select(
        *key, *FEATURES, F.col(target).cast("double").alias("label"))
    train = stable_order(train, key).persist(StorageLevel.MEMORY_AND_DISK)
    moments = features.moments_list(features.feature_moments(train, "label"))
    rf = _forest(num_trees, max_depth, max_bins, seed,
                 memory_mb=memory_budget_mb(listings.sparkSession))
    model = rf.fit(train.select(_vector(moments).alias("features"), "label"))
    train.unpersist()
    return CarForest(target, codes, moments, model, as_of)


def predict(model: CarForest, listings: DataFrame, strict: bool = True) -> DataFrame:
    """Score listings: ``prediction`` is NULL where a feature is NULL or infinite.

    With ``strict`` a label missing from the model's codes fails the job.
    """
    df = prepared(listings, model.codes, model.target, strict=strict, as_of=model.as_of)
    scored = model.forest.transform(df.withColumn("features", _vector(model.moments)))
    return (scored.withColumn("prediction", F.when(features.usable(), F.col("prediction")))
            .drop("features"))


def _named(listings: DataFrame) -> DataFrame:
    """Keep the brand and model labels beside the codes that replace them."""
    return listings.withColumns({"brand_name": F.col("brand"), "model_name": F.col("model")})


def score_prices(model: CarForest, listings: DataFrame, strict: bool = True,
                 key: list[str] | None = None) -> DataFrame:
    """Price predictions with codes and names: the predictions table, keyed
    by ``key`` (default ``listing_id``)."""
    return (predict(model, _named(listings), strict)
            .withColumn("predicted_price", F.col("prediction"))
            .select(*(key or ["listing_id"]), *PRICE_OUTPUT[1:]))


def score_life(model: CarForest, listings: DataFrame, strict: bool = True) -> DataFrame:
    """Remaining-life predictions, in a column named ``predicted_car_age``."""
    return (predict(model, _named(listings), strict)
            .withColumn("predicted_car_age", F.col("prediction"))
            .select(*LIFE_OUTPUT))


COMMITTED = "committed"


def save(model: CarForest, path: str) -> str:
    """Store forest, scaler and encoders as a new version under ``path`` and
    return its folder.  The newest complete version is the one
    :func:`load` restores; earlier versions are kept."""
    spark = model.codes.sparkSession
    base = f"{path.rstrip('/')}/version={sinks.new_run_id()}"
    model.codes.write.parquet(f"{base}/encoders")
    rows = [(f, m, s, model.target, model.as_of) for f, (m, s) in zip(FEATURES, model.moments)]
    (spark.createDataFrame(rows, "feature string, mean double, std double, target string, "
                                 "as_of long")
     .coalesce(1).write.parquet(f"{base}/scaler"))
    model.forest.write().save(f"{base}/forest")
    spark.createDataFrame([(base,)], "version string").coalesce(1).write.parquet(
        f"{base}/{COMMITTED}")
    return base


def _current_model(spark: SparkSession, path: str) -> str:
    base = sinks.current_version_path(spark, path, f"{COMMITTED}/_SUCCESS")
    if base is None:
        raise FileNotFoundError(f"no stored model under {path}")
    return base


def load(spark: SparkSession, path: str) -> CarForest:
    """Restore the newest model stored by :func:`save` under ``path``."""
    base = _current_model(spark, path)
    codes = spark.read.parquet(f"{base}/encoders")
    scaler = {r["feature"]: r for r in spark.read.parquet(f"{base}/scaler").collect()}
    moments = [(scaler[f]["mean"], scaler[f]["std"]) for f in FEATURES]
    first = scaler[FEATURES[0]]
    forest = RandomForestRegressionModel.load(f"{base}/forest")
    return CarForest(first["target"], codes, moments, forest, int(first["as_of"]))


def price_model_job(listings: DataFrame, model_path: str | None = None,
                    predictions_path: str | None = None, **forest) -> DataFrame:
    """Train the price forest, store it, score every listing and replace the
    predictions table with a new version (when paths are given); returns the
    predictions."""
    model = fit(listings, PRICE, **forest)
    if model_path:
        save(model, model_path)
    out = score_prices(model, listings)
    if predictions_path:
        out = sinks.write_version(out, predictions_path)
    return out


def life_model_job(listings: DataFrame, model_path: str | None = None,
                   predictions_path: str | None = None, **forest) -> DataFrame:
    """Train the remaining-life forest, store it apart from the price model,
    score every listing and replace the life predictions table with a new
    version."""
    model = fit(listings, LIFE, **forest)
    if model_path:
        save(model, model_path)
    out = score_life(model, listings)
    if predictions_path:
        out = sinks.write_version(out, predictions_path)
    return out


# --- validation on a held-out split -------------------------------------------

def error_report(scored: DataFrame, actual: str, predicted: str,
                 train_mean: float, train_median: float) -> DataFrame:
    """One-row error summary of ``predicted`` against ``actual``.

    ``mae``, ``rmse`` and ``r2``, the mean absolute error of always
    predicting ``train_mean`` and the median absolute errors of the model and
    of always predicting ``train_median``.  All are global aggregates that
    combine partially on every task; medians use a mergeable quantile
    sketch with rank error below one in a million.
    """
    y = F.col(actual).cast("double")
    err = F.col(predicted) - y
    summary = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("sse"),
        F.avg(y).alias("mean_y"),
        F.sum(y * y).alias("sum_y2"),
        F.avg(F.abs(y - F.lit(train_mean))).alias("baseline_mae"),
        F.percentile_approx(F.abs(err), 0.5, MEDIAN_ACCURACY).alias("median_ae"),
        F.percentile_approx(F.abs(y - F.lit(train_median)), 0.5, MEDIAN_ACCURACY)
        .alias("baseline_median_ae"))
    sst = F.col("sum_y2") - F.col("n") * F.col("mean_y") * F.col("mean_y")
    return summary.select(
        F.col("n").alias("n_test"), "mae", "rmse",
        F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"),
        "baseline_mae", "median_ae", "baseline_median_ae")


def holdout_evaluation(listings: DataFrame, target: str = PRICE,
                       test_fraction: float = 0.2, **forest) -> DataFrame:
    """Train on the training side of the key-based split and report the error
    on the test side against the mean and median predictors.

    Test rows are usable listings with a finite target; for the price model
    only plausible prices (``PRICE_RANGE``) are judged.
    """
    side = features.holdout_side(F.col("listing_id"), test_fraction)
    split = listings.withColumn("_side", side)
    train_side = split.where(F.col("_side") == "train").drop("_side")
    test_side = split.where(F.col("_side") == "test").drop("_side")
    model = fit(train_side, target, codes=encoding.label_codes(train_side), **forest)
    train_rows = training_rows(prepared(train_side, model.codes, target, strict=False,
                                        as_of=model.as_of), target)
    stats = train_rows.agg(
        F.count(F.lit(1)).alias("n_train"),
        F.avg(F.col(target).cast("double")).alias("mean"),
        F.percentile_approx(F.col(target).cast("double"), 0.5, MEDIAN_ACCURACY)
        .alias("median")).first()
    scored = predict(model, test_side, strict=False)
    judged = scored.where(F.col("prediction").isNotNull() & features.is_finite(F.col(target)))
    if target == PRICE:
        judged = judged.where(F.col(PRICE).between(*PRICE_RANGE))
    report = error_report(judged, target, "prediction", stats["mean"], stats["median"])
    return report.select(F.lit(stats["n_train"]).cast("long").alias("n_train"),
                         F.col("n_test").cast("long").alias("n_test"),
                         "mae", "rmse", "r2", "baseline_mae", "median_ae",
                         "baseline_median_ae")


# --- scoring later listings with a stored model -------------------------------

REJECT, FAIL = "reject", "fail"


def unseen_labels(listings: DataFrame, codes: DataFrame) -> DataFrame:
    """The category labels of ``listings`` that ``codes`` lacks: ``listing_id``,
    ``column_name`` and ``label``."""
    labels = listings.unpivot(["listing_id"], encoding.CATEGORY_COLUMNS, "column_name", "label")
    known = broadcast_if_small(codes.select("column_name", "label"))
    return labels.where(F.col("label").isNotNull()).join(known, ["column_name", "label"], "left_anti").select(
        "listing_id", "column_name", "label")


def score_with_saved_model(listings: DataFrame, model_path: str, predictions_path: str,
                           rejects_path: str, cutoff: dt.datetime | None = None,
                           on_unseen: str = REJECT, **forest) -> DataFrame:
    """Train on listings stamped before ``cutoff``, store the model, reload it,
    score the listings stamped at or after ``cutoff`` and write the predictions.

    ``cutoff`` defaults to the start of the newest listing's day. Codes and
    moments come from the earlier listings only. Labels they lack are written
    to ``rejects_path``, one row per listing and column. Such a listing keeps
    its row, with its names as given but neither that label's code nor a
    price; with ``on_unseen="fail"`` the job raises ``UnseenLabelError``
    instead and writes no predictions.
    """
    if on_unseen not in (REJECT, FAIL):
        raise ValueError(f"on_unseen must be {REJECT!r} or {FAIL!r}, not {on_unseen!r}")
    spark = listings.sparkSession
    stamp = F.col("event_timestamp")
    start = F.lit(cutoff) if cutoff is not None else F.lit(
        listings.agg(F.date_trunc("day", F.max(stamp))).first()[0]).cast("timestamp")
    earlier, later = listings.where(stamp < start), listings.where(stamp >= start)
    save(fit(earlier, PRICE, **forest), model_path)
    model = load(spark, model_path)
    rejects = sinks.write_version(unseen_labels(later, model.codes), rejects_path)
    first = rejects.first() if on_unseen == FAIL else None
    if first is not None:
        raise encoding.UnseenLabelError(f"unseen label in {first['column_name']}: {first['label']}")
    return sinks.write_version(score_prices(model, later, strict=False), predictions_path)


# --- asking prices against models that never saw the car ------------------------

# What makes two listings the same car.
CAR = ["brand", "model", "year", "engine_size", "fuel_type", "transmission", "mileage",
       "car_doors", "owner_count"]


def asking_price_check(listings: DataFrame, folds: int = 2, **forest) -> DataFrame:
    """Each listing's price beside an estimate by a forest that never saw the car.

    Cars are dealt to ``folds`` by a hash of all that describes them, so every
    listing of a car is in one fold. A fold is scored by the forest trained on
    the other folds. Listings with a missing or infinite feature get no
    estimate; ``price_gap`` is the price less the estimate.
    """
    codes = encoding.label_codes(listings)
    fold = F.pmod(F.xxhash64(*CAR), F.lit(folds))
    scored = []
    for number in range(folds):
        model = fit(listings.where(fold != number), PRICE, codes=codes, **forest)
        scored.append(predict(model, _named(listings.where(fold == number)), strict=False).select(
            "listing_id", F.col("brand_name").alias("brand"), F.col("model_name").alias("model"), "price",
            F.col("prediction").alias("estimated_price")))
    return reduce(DataFrame.unionByName, scored).withColumn("price_gap", F.col("price") - F.col("estimated_price"))


# --- the all-in-one draft unit -------------------------------------------------

DRAFT_CATEGORIES = encoding.CATEGORY_COLUMNS
DRAFT_INPUTS = ["brand_idx", "model_idx", "car_age", "engine_size", "fuel_type_idx",
                "transmission_idx", "mileage", "mileage_per_year", "car_doors", "owner_count"]
DRAFT_PRICE_OUTPUT = ["listing_id", "brand", "model", "year", "mileage", "predicted_price"]
DRAFT_LIFE_OUTPUT = ["listing_id", "brand", "model", "year", "mileage", "predicted_car_age"]


def _draft_derive_sql(as_of: int) -> str:
    """Age and unrounded mileage per year, with float division semantics."""
    age = f"CAST({as_of} - year AS DOUBLE)"
    den = f"({age} + 1)"
    return (f"SELECT *, {age} AS car_age, "
            f"CASE WHEN mileage IS NULL OR year IS NULL THEN NULL "
            f"WHEN {den} = 0 THEN CASE WHEN mileage > 0 THEN double('Infinity') "
            f"WHEN mileage < 0 THEN double('-Infinity') END "
            f"ELSE CAST(mileage AS DOUBLE) / {den} END AS mileage_per_year "
            f"FROM __THIS__")


def _draft_inputs_ok() -> str:
    """SQL test that every raw and derived input is present and finite."""
    parts = [f"{c} IS NOT NULL" for c in DRAFT_CATEGORIES]
    for c in ["car_age", "engine_size", "mileage", "mileage_per_year", "car_doors",
              "owner_count"]:
        parts.append(f"{c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)) "
                     f"AND abs(CAST({c} AS DOUBLE)) != double('Infinity')")
    return " AND ".join(parts)


def _category_arity(df: DataFrame) -> int:
    counts = encoding.frequency_codes(df).groupBy("column_name").count()
    top = counts.agg(F.max("count")).first()[0]
    return int(top or 0)


def fit_draft_unit(listings: DataFrame, target: str = PRICE, num_trees: int = NUM_TREES,
                   max_depth: int = MAX_DEPTH, seed: int = SEED,
                   as_of: int = DEFAULT_AS_OF_YEAR) -> PipelineModel:
    """Fit the all-in-one unit: derivation, frequency-ordered indexers (unseen
    labels kept), an unscaled assembler, the forest and a final stage that
    clears predictions of rows with a missing or infinite input.

    Category codes stay nominal, so the bin budget grows with the largest
    vocabulary.
    """
    ensure_checkpoint_root(listings.sparkSession)
    derive = SQLTransformer(statement=_draft_derive_sql(as_of))
    label = target
    df = listings
    if target == LIFE:
        df = df.withColumn(LIFE, remaining_useful_life(F.lit(as_of) - F.col("year")))
    train = (derive.transform(df)
             .where(F.expr(_draft_inputs_ok()) & features.is_finite(F.col(label)))
             .drop("car_age", "mileage_per_year"))
    train = stable_order(train.withColumn(label, F.col(label).cast("double")), ["listing_id"], listings.count())
    bins = max(64, _category_arity(listings) + 2)
    indexer = StringIndexer(inputCols=DRAFT_CATEGORIES,
                            outputCols=[f"{c}_idx" for c in DRAFT_CATEGORIES],
                            stringOrderType="frequencyDesc", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=DRAFT_INPUTS, outputCol="features",
                                handleInvalid="keep")
    forest = _forest(num_trees, max_depth, bins, seed, strategy="auto", label=label,
                     memory_mb=memory_budget_mb(listings.sparkSession), cache_nodes=False)
    out_col = "predicted_price" if target == PRICE else "predicted_car_age"
    finish = SQLTransformer(statement=(
        f"SELECT *, CASE WHEN {_draft_inputs_ok()} THEN prediction END AS {out_col} "
        f"FROM __THIS__"))
    return Pipeline(stages=[derive, indexer, assembler, forest, finish]).fit(train)


def score_draft_unit(unit: PipelineModel, listings: DataFrame, target: str = PRICE) -> DataFrame:
    """Score listings with a fitted draft unit; labels stay as given."""
    out = DRAFT_PRICE_OUTPUT if target == PRICE else DRAFT_LIFE_OUTPUT
    return unit.transform(listings).select(*out)


def save_draft_unit(spark: SparkSession, unit: PipelineModel, path: str) -> str:
    """Store a fitted draft unit as a new version under ``path``."""
    base = f"{path.rstrip('/')}/version={sinks.new_run_id()}"
    unit.write().save(f"{base}/unit")
    spark.createDataFrame([(base,)], "version string").coalesce(1).write.parquet(
        f"{base}/{COMMITTED}")
    return base


def load_draft_unit(spark: SparkSession, path: str) -> PipelineModel:
    """Restore the newest draft unit stored under ``path``."""
    return PipelineModel.load(f"{_current_model(spark, path)}/unit")


def draft_unit_job(listings: DataFrame, target: str, unit_path: str,
                   predictions_path: str, **forest) -> DataFrame:
    """Fit the draft unit, store it as a new version, reload it, score every
    listing and write the predictions as a new version of their table."""
    spark = listings.sparkSession
    unit = fit_draft_unit(listings, target, **forest)
    save_draft_unit(spark, unit, unit_path)
    reloaded = load_draft_unit(spark, unit_path)
    return sinks.write_version(score_draft_unit(reloaded, listings, target), predictions_path)
