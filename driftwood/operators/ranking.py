"""Ordered numbering within groups without gathering a group in one task.

``row_number()`` over a window partitioned by a group sends the whole group
to one task.  Here rows are range-partitioned in sort order instead, each
row gets its position inside its partition, and a small table of per
partition and group counts gives each partition's offset within the group.
Only that table (partitions x groups rows) is ever ordered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.operators.joins import broadcast_if_small
from driftwood.session import materialize

# monotonically_increasing_id puts the partition index in the upper bits and
# the row's position within the partition in the lower 33 bits.
_POSITION_BITS = 33


def number_within(df: DataFrame, group: str, order: list[Column], name: str = "code") -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``group``
    when sorted by ``order`` (ties keep an arbitrary but fixed order)."""
    ordered = (df.repartitionByRange(F.col(group), *order)
               .sortWithinPartitions(F.col(group), *order))
    ids = materialize(ordered.withColumn("_id", F.monotonically_increasing_id()), "numbered")
    numbered = ids.select(
        "*", F.shiftright("_id", _POSITION_BITS).alias("_part"),
        F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos")).drop("_id")
    counts = (numbered.groupBy("_part", group)
              .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_part", group, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(broadcast_if_small(offsets), ["_part", group])
            .withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long"))
            .drop("_part", "_pos", "_first", "_offset"))
