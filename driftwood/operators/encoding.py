"""Category encoders fitted as small vocabulary tables.

An encoder is a DataFrame ``(column_name, label, code)``.  Fitting is one
distinct-label aggregate over all category columns at once; encoding and
decoding are broadcast joins against the vocabulary, whose size is checked
before it is broadcast.  Labels compare exactly: case, trailing spaces and
Unicode form all matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwood.operators.joins import broadcast_if_small
from driftwood.operators.ranking import number_within

CATEGORY_COLUMNS = ["brand", "model", "fuel_type", "transmission"]


def category_vocabulary(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Distinct non-NULL labels of each category column: ``column_name, label``.

    One scan unpivots all columns; the distinct aggregate combines map-side.
    """
    return (df.select(*columns)
            .unpivot([], columns, "column_name", "label")
            .where(F.col("label").isNotNull())
            .distinct())


def label_counts(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Rows per label of each category column: ``column_name, label, n``."""
    return (df.select(*columns)
            .unpivot([], columns, "column_name", "label")
            .where(F.col("label").isNotNull())
            .groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n")))


def label_codes(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Sorted-label encoder: each column's distinct labels coded 0, 1, ... in
    ascending code-point order (Spark compares strings by UTF-8 bytes, which
    orders by code point).  The numbering is distributed: no column's
    vocabulary is gathered in one task."""
    return number_within(category_vocabulary(df, columns), "column_name", [F.col("label")])


def frequency_codes(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Frequency encoder: most common label first, ties by label; code k (the
    label count) is left for unseen labels and NULL."""
    return (number_within(label_counts(df, columns), "column_name",
                          [F.col("n").desc(), F.col("label").asc()])
            .select("column_name", "label", "code", "n"))


class UnseenLabelError(ValueError):
    """A label to encode is missing from the fitted codes."""


def encode(df: DataFrame, codes: DataFrame, columns: list[str] = CATEGORY_COLUMNS,
           strict: bool = True, unseen_code: bool = False) -> DataFrame:
    """Replace each category label by its code (NULL stays NULL).

    With ``strict`` an unseen non-NULL label fails the job with an error.
    With ``unseen_code`` unseen labels and NULL take code k instead.
    """
    vocab = broadcast_if_small(codes.select("column_name", "label", "code"))
    out = df
    for c in columns:
        lookup = (vocab.where(F.col("column_name") == c)
                  .select(F.col("label").alias(f"_l_{c}"), F.col("code").alias(f"_c_{c}")))
        out = out.join(lookup, out[c] == lookup[f"_l_{c}"], "left")
        code = F.col(f"_c_{c}")
        if strict:
            code = F.when(F.col(c).isNotNull() & code.isNull(),
                          F.raise_error(F.concat(F.lit(f"unseen label in {c}: "), F.col(c)))
                          .cast("long")).otherwise(code)
        if unseen_code:
            k = codes.where(F.col("column_name") == c).count()
            code = F.coalesce(code, F.lit(k).cast("long"))
        out = out.withColumn(c, code).drop(f"_l_{c}", f"_c_{c}")
    return out


def decode(df: DataFrame, codes: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add label columns for code columns: ``columns`` maps code column to
    the name of the label column to add."""
    vocab = broadcast_if_small(codes.select("column_name", "label", "code"))
    out = df
    for c, name in columns.items():
        lookup = (vocab.where(F.col("column_name") == c)
                  .select(F.col("code").alias(f"_k_{c}"), F.col("label").alias(name)))
        out = out.join(lookup, out[c] == lookup[f"_k_{c}"], "left").drop(f"_k_{c}")
    return out


CATEGORY_VOCABULARY_SQL = """
SELECT DISTINCT column_name, label FROM (
  SELECT 'brand' AS column_name, brand AS label FROM car_listings
  UNION ALL SELECT 'model', model FROM car_listings
  UNION ALL SELECT 'fuel_type', fuel_type FROM car_listings
  UNION ALL SELECT 'transmission', transmission FROM car_listings)
WHERE label IS NOT NULL
"""

LABEL_CODES_SQL = """
SELECT column_name, label,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY label COLLATE "binary") - 1 AS BIGINT) AS code
FROM (""" + CATEGORY_VOCABULARY_SQL + """)
"""

FREQUENCY_CODES_SQL = """
SELECT column_name, label,
       CAST(row_number() OVER (PARTITION BY column_name
                               ORDER BY n DESC, label COLLATE "binary") - 1 AS BIGINT) AS code,
       n
FROM (SELECT column_name, label, count(*) AS n FROM (
        SELECT 'brand' AS column_name, brand AS label FROM car_listings
        UNION ALL SELECT 'model', model FROM car_listings
        UNION ALL SELECT 'fuel_type', fuel_type FROM car_listings
        UNION ALL SELECT 'transmission', transmission FROM car_listings)
      WHERE label IS NOT NULL GROUP BY 1, 2)
"""
