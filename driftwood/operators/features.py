"""Model features for car listings: derive, assemble, standardise and split.

The ten features, in order: brand and model codes, car age, engine size, fuel
type and transmission codes, mileage, mileage per year, doors and owner count.
``price_per_mile`` is never a feature: it would leak the price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions.cars import DEFAULT_AS_OF_YEAR, car_age, mileage_per_year

FEATURES = ["brand", "model", "car_age", "engine_size", "fuel_type", "transmission",
            "mileage", "mileage_per_year", "car_doors", "owner_count"]

# Golden-ratio step for the hold-out split: consecutive keys spread evenly
# over [0, 1), so the test share tracks the requested fraction closely.
_GOLDEN = 0.6180339887498949


def with_car_features(df: DataFrame, as_of: int = DEFAULT_AS_OF_YEAR,
                      rounded: bool = True) -> DataFrame:
    """Add ``car_age`` and ``mileage_per_year`` (from ``year`` and ``mileage``)."""
    age = car_age(F.col("year"), as_of)
    return (df.withColumn("car_age", age)
            .withColumn("mileage_per_year", mileage_per_year(F.col("mileage"), age, rounded)))


def is_finite(c: Column) -> Column:
    d = c.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != float("inf"))


def usable(columns: list[str] = FEATURES) -> Column:
    """True when every feature is non-NULL and finite."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_finite(F.col(c))
    return cond


def feature_array(columns: list[str] = FEATURES) -> Column:
    """The features as ``array<double>``, NULL when the row is not usable."""
    return F.when(usable(columns), F.array(*[F.col(c).cast("double") for c in columns]))


def feature_moments(encoded: DataFrame, target: str = "price",
                    columns: list[str] = FEATURES) -> DataFrame:
    """Mean and population deviation of each feature over training rows
    (usable, non-NULL target): ``feature, mean, std``.  One global aggregate,
    combined map-side."""
    train = encoded.where(usable(columns) & F.col(target).isNotNull())
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    wide = train.agg(*aggs)
    stack = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"),
                                        F.col(f"m_{c}").alias("mean"),
                                        F.col(f"s_{c}").alias("std")) for c in columns]))
    return wide.select(stack)


def scale_array(features: Column, moments: list[tuple[float, float]]) -> Column:
    """Standardise a feature array with fixed (mean, std) pairs; a zero
    deviation counts as 1, so a constant feature scales to zeros."""
    means = F.array(*[F.lit(0.0 if mean is None else float(mean)) for mean, _ in moments])
    deviations = F.array(*[F.lit(float(std or 1.0)) for _, std in moments])
    # ``features`` stands here once: named for each element, it would be worked out as often.
    return F.transform(features, lambda x, i: (x - F.get(means, i)) / F.get(deviations, i))


def moments_list(moments: DataFrame, columns: list[str] = FEATURES) -> list[tuple[float, float]]:
    """The fitted moments in feature order (ten numbers each, read once)."""
    got = {r["feature"]: (r["mean"], r["std"]) for r in moments.collect()}
    return [got[c] for c in columns]


def holdout_side(key: Column, test_fraction: float = 0.2) -> Column:
    """'test' or 'train' as a fixed function of the key alone.

    The key (mod 2^32) times the golden ratio, fractional part, below
    ``test_fraction`` is 'test'.  It ignores row order, partitioning and the
    other rows, so a listing keeps its side across runs.
    """
    k = F.pmod(key, F.lit(4294967296)).cast("double")
    u = k * F.lit(_GOLDEN) - F.floor(k * F.lit(_GOLDEN))
    return F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))

