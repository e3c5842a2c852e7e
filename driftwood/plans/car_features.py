"""Per-listing car features, encoders and their fitted statistics.

These are the building blocks of the price and remaining-life models, exposed
as queries so that each step can be inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.functions.cars import (
    DEFAULT_AS_OF_YEAR, car_age, mileage_per_year, price_per_mile, remaining_useful_life)
from driftwood.operators import encoding, features
from driftwood.operators.features import FEATURES


def car_age_table(listings: DataFrame, as_of: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    return listings.select("listing_id", car_age(F.col("year"), as_of).alias("car_age"))


def mileage_per_year_table(listings: DataFrame, as_of: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    age = car_age(F.col("year"), as_of)
    return listings.select("listing_id",
                           mileage_per_year(F.col("mileage"), age).alias("mileage_per_year"))


def price_per_mile_table(listings: DataFrame) -> DataFrame:
    return listings.select("listing_id",
                           price_per_mile(F.col("price"), F.col("mileage")).alias("price_per_mile"))


def remaining_useful_life_table(listings: DataFrame, as_of: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    age = car_age(F.col("year"), as_of)
    return listings.select("listing_id",
                           remaining_useful_life(age).alias("remaining_useful_life"))


def encode_listings(listings: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Category labels replaced by sorted-label codes fitted on ``listings``
    (or by the given ``codes``; an unseen label then fails the job)."""
    codes = codes if codes is not None else encoding.label_codes(listings)
    cols = ["listing_id", *encoding.CATEGORY_COLUMNS]
    return encoding.encode(listings.select(*cols), codes).select(*cols)


def decode_labels(listings: DataFrame) -> DataFrame:
    """Brand and model names recovered from their codes."""
    codes = encoding.label_codes(listings)
    enc = encoding.encode(listings.select("listing_id", "brand", "model"), codes,
                          ["brand", "model"])
    return (encoding.decode(enc, codes, {"brand": "brand_name", "model": "model_name"})
            .select("listing_id", "brand", "brand_name", "model", "model_name"))


def encoded_features(listings: DataFrame, codes: DataFrame | None = None,
                     as_of: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Listings with coded categories and derived age and mileage features."""
    codes = codes if codes is not None else encoding.label_codes(listings)
    return features.with_car_features(encoding.encode(listings, codes), as_of)


def feature_moments(listings: DataFrame) -> DataFrame:
    return features.feature_moments(encoded_features(listings))


def assemble_features(listings: DataFrame) -> DataFrame:
    return encoded_features(listings).select(
        "listing_id", features.feature_array().alias("features"), "price")


def scale_features(listings: DataFrame) -> DataFrame:
    enc = encoded_features(listings)
    moments = features.moments_list(features.feature_moments(enc))
    return enc.select("listing_id",
                      features.scale_array(features.feature_array(), moments).alias("scaled"))


def brand_year_prices(listings: DataFrame, low: int = 1000, high: int = 100000) -> DataFrame:
    """Per brand label (exact) and model year: listings, those with a
    plausible price (``low`` to ``high``), and the mean, lowest and highest
    plausible price and mean mileage.  Placeholder prices such as 1 or
    9999999 are left out of the statistics, not out of the count.  One
    partial aggregate: each task ships at most one row per brand and year.
    """
    ok = F.col("price").between(low, high)
    price = F.when(ok, F.col("price"))
    return (listings.groupBy("brand", "year")
            .agg(F.count(F.lit(1)).alias("n_listings"),
                 F.count(price).alias("n_priced"),
                 F.avg(price).alias("mean_price"),
                 F.min(price).alias("min_price"),
                 F.max(price).alias("max_price"),
                 F.avg(F.when(ok, F.col("mileage"))).alias("mean_mileage")))


def holdout_split(listings: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    return listings.select("listing_id",
                           features.holdout_side(F.col("listing_id"), test_fraction).alias("split"))


CAR_AGE_SQL = "SELECT listing_id, CAST(2025 - year AS BIGINT) AS car_age FROM car_listings"

_RATIO = """CASE WHEN {n} IS NULL OR {d} IS NULL THEN NULL
     WHEN {d} = 0 THEN CASE WHEN {n} > 0 THEN 'Infinity'::DOUBLE
                            WHEN {n} < 0 THEN '-Infinity'::DOUBLE END
     ELSE CAST({n} AS DOUBLE) / {d} END"""

MILEAGE_PER_YEAR_SQL = (
    "SELECT listing_id, round_even(100 * ("
    + _RATIO.format(n="mileage", d="(2025 - year + 1)")
    + "), 0) / 100 AS mileage_per_year FROM car_listings")

PRICE_PER_MILE_SQL = (
    "SELECT listing_id, " + _RATIO.format(n="price", d="mileage")
    + " AS price_per_mile FROM car_listings")

REMAINING_USEFUL_LIFE_SQL = """
SELECT listing_id,
       CAST(CASE WHEN 20 - (2025 - year) < 0 THEN 0 ELSE 20 - (2025 - year) END AS BIGINT)
         AS remaining_useful_life
FROM car_listings
"""

_CODES_CTE = """
WITH codes AS (
  SELECT column_name, label,
         row_number() OVER (PARTITION BY column_name ORDER BY label COLLATE "binary") - 1 AS code
  FROM (SELECT DISTINCT column_name, label FROM (
          SELECT 'brand' AS column_name, brand AS label FROM car_listings
          UNION ALL SELECT 'model', model FROM car_listings
          UNION ALL SELECT 'fuel_type', fuel_type FROM car_listings
          UNION ALL SELECT 'transmission', transmission FROM car_listings)
        WHERE label IS NOT NULL))
"""

ENCODE_LISTINGS_SQL = _CODES_CTE + """
SELECT l.listing_id,
       CAST(b.code AS BIGINT) AS brand, CAST(m.code AS BIGINT) AS model,
       CAST(f.code AS BIGINT) AS fuel_type, CAST(t.code AS BIGINT) AS transmission
FROM car_listings l
LEFT JOIN codes b ON b.column_name = 'brand' AND b.label = l.brand
LEFT JOIN codes m ON m.column_name = 'model' AND m.label = l.model
LEFT JOIN codes f ON f.column_name = 'fuel_type' AND f.label = l.fuel_type
LEFT JOIN codes t ON t.column_name = 'transmission' AND t.label = l.transmission
"""

DECODE_LABELS_SQL = _CODES_CTE + """
SELECT l.listing_id, CAST(b.code AS BIGINT) AS brand, b.label AS brand_name,
       CAST(m.code AS BIGINT) AS model, m.label AS model_name
FROM car_listings l
LEFT JOIN codes b ON b.column_name = 'brand' AND b.label = l.brand
LEFT JOIN codes m ON m.column_name = 'model' AND m.label = l.model
"""

FEATURE_MOMENTS_SQL = _CODES_CTE + """
, f AS (
  SELECT CAST(b.code AS DOUBLE) AS brand, CAST(m.code AS DOUBLE) AS model,
         CAST(2025 - l.year AS DOUBLE) AS car_age, l.engine_size,
         CAST(fu.code AS DOUBLE) AS fuel_type, CAST(t.code AS DOUBLE) AS transmission,
         CAST(l.mileage AS DOUBLE) AS mileage,
         round_even(100 * (""" + _RATIO.format(n="l.mileage", d="(2025 - l.year + 1)") + """), 0) / 100
           AS mileage_per_year,
         CAST(l.car_doors AS DOUBLE) AS car_doors, CAST(l.owner_count AS DOUBLE) AS owner_count,
         l.price
  FROM car_listings l
  LEFT JOIN codes b ON b.column_name = 'brand' AND b.label = l.brand
  LEFT JOIN codes m ON m.column_name = 'model' AND m.label = l.model
  LEFT JOIN codes fu ON fu.column_name = 'fuel_type' AND fu.label = l.fuel_type
  LEFT JOIN codes t ON t.column_name = 'transmission' AND t.label = l.transmission),
u AS (
  SELECT * FROM f
  WHERE price IS NOT NULL
    AND isfinite(brand) AND isfinite(model) AND isfinite(car_age) AND isfinite(engine_size)
    AND isfinite(fuel_type) AND isfinite(transmission) AND isfinite(mileage)
    AND isfinite(mileage_per_year) AND isfinite(car_doors) AND isfinite(owner_count))
SELECT feature, mean, std FROM (
  SELECT 'brand' AS feature, avg(brand) AS mean, stddev_pop(brand) AS std FROM u
  UNION ALL SELECT 'model', avg(model), stddev_pop(model) FROM u
  UNION ALL SELECT 'car_age', avg(car_age), stddev_pop(car_age) FROM u
  UNION ALL SELECT 'engine_size', avg(engine_size), stddev_pop(engine_size) FROM u
  UNION ALL SELECT 'fuel_type', avg(fuel_type), stddev_pop(fuel_type) FROM u
  UNION ALL SELECT 'transmission', avg(transmission), stddev_pop(transmission) FROM u
  UNION ALL SELECT 'mileage', avg(mileage), stddev_pop(mileage) FROM u
  UNION ALL SELECT 'mileage_per_year', avg(mileage_per_year), stddev_pop(mileage_per_year) FROM u
  UNION ALL SELECT 'car_doors', avg(car_doors), stddev_pop(car_doors) FROM u
  UNION ALL SELECT 'owner_count', avg(owner_count), stddev_pop(owner_count) FROM u)
"""

__all__ = ["FEATURES"]

_FEATURE_TABLE_CTE = _CODES_CTE + """
, f AS (
  SELECT l.listing_id, l.price,
         CAST(b.code AS DOUBLE) AS brand, CAST(m.code AS DOUBLE) AS model,
         CAST(2025 - l.year AS DOUBLE) AS car_age, l.engine_size,
         CAST(fu.code AS DOUBLE) AS fuel_type, CAST(t.code AS DOUBLE) AS transmission,
         CAST(l.mileage AS DOUBLE) AS mileage,
         round_even(100 * (""" + _RATIO.format(n="l.mileage", d="(2025 - l.year + 1)") + """), 0) / 100
           AS mileage_per_year,
         CAST(l.car_doors AS DOUBLE) AS car_doors, CAST(l.owner_count AS DOUBLE) AS owner_count
  FROM car_listings l
  LEFT JOIN codes b ON b.column_name = 'brand' AND b.label = l.brand
  LEFT JOIN codes m ON m.column_name = 'model' AND m.label = l.model
  LEFT JOIN codes fu ON fu.column_name = 'fuel_type' AND fu.label = l.fuel_type
  LEFT JOIN codes t ON t.column_name = 'transmission' AND t.label = l.transmission),
g AS (
  SELECT *, coalesce(isfinite(brand) AND isfinite(model) AND isfinite(car_age)
                     AND isfinite(engine_size) AND isfinite(fuel_type) AND isfinite(transmission)
                     AND isfinite(mileage) AND isfinite(mileage_per_year)
                     AND isfinite(car_doors) AND isfinite(owner_count), false) AS usable
  FROM f)
"""

ASSEMBLE_FEATURES_SQL = _FEATURE_TABLE_CTE + """
SELECT listing_id,
       CASE WHEN usable THEN [brand, model, car_age, engine_size, fuel_type, transmission,
                              mileage, mileage_per_year, car_doors, owner_count] END AS features,
       price
FROM g
"""

_SCALED = ", ".join(
    "({c} - m_{c}) / CASE WHEN coalesce(s_{c}, 0) = 0 THEN 1 ELSE s_{c} END".format(c=c)
    for c in FEATURES)
_MOMENT_COLS = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES)

SCALE_FEATURES_SQL = _FEATURE_TABLE_CTE + """
, mo AS (SELECT """ + _MOMENT_COLS + """ FROM g WHERE usable AND price IS NOT NULL)
SELECT listing_id, CASE WHEN usable THEN [""" + _SCALED + """] END AS scaled
FROM g, mo
"""

HOLDOUT_SPLIT_SQL = """
SELECT listing_id,
       CASE WHEN k * 0.6180339887498949 - floor(k * 0.6180339887498949) < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM (SELECT listing_id,
             CAST(((listing_id % 4294967296) + 4294967296) % 4294967296 AS DOUBLE) AS k
      FROM car_listings)
"""

BRAND_YEAR_PRICES_SQL = """
SELECT brand, year, count(*) AS n_listings,
       count(CASE WHEN price BETWEEN 1000 AND 100000 THEN price END) AS n_priced,
       avg(CASE WHEN price BETWEEN 1000 AND 100000 THEN price END) AS mean_price,
       min(CASE WHEN price BETWEEN 1000 AND 100000 THEN price END) AS min_price,
       max(CASE WHEN price BETWEEN 1000 AND 100000 THEN price END) AS max_price,
       avg(CASE WHEN price BETWEEN 1000 AND 100000 THEN mileage END) AS mean_mileage
FROM car_listings GROUP BY brand, year
"""
