"""What came before, per key and in time order, without a task for each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(df: DataFrame, key: str, order: list[str], value: Column, name: str,
                unit: str = "month", current: bool = True) -> DataFrame:
    """Add ``name``: the greatest ``value`` among a key's rows so far.

    ``order`` starts with a timestamp; with ``current`` a row counts itself.
    Rows are compared within a ``unit`` of time, and each unit starts from the
    greatest value of the units before it, so the rows of a key that holds a
    large share of the table are dealt over many tasks.
    """
    part = [key, "_unit"]
    rows = df.withColumns({"_unit": F.date_trunc(unit, order[0]), "_value": value})
    so_far = Window.partitionBy(*part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0 if current else -1)
    earlier = Window.partitionBy(key).orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(*part).agg(F.max("_value").alias("_most")).select(
        *part, F.max("_most").over(earlier).alias("_before"))
    return (rows.withColumn("_own", F.max("_value").over(so_far)).join(before, part)
            .withColumn(name, F.greatest("_own", "_before")).drop("_unit", "_value", "_own", "_before"))
