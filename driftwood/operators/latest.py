"""Newest row per key.

A ``max`` over a struct ordered by (time, tie-breakers) is an ordinary
aggregate: it combines partially on the map side, so a station holding a third
of all rows still ships one row per task, never its whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str],
                   payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` lists the ranking columns, most significant first; the caller
    makes them unique within a key so the choice is deterministic.  NULL keys
    form their own group, as in ``GROUP BY``.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranked = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
                      *[F.col(p).alias(p) for p in payload])
    return (df.groupBy(*keys).agg(F.max(ranked).alias("_best"))
            .select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload]))
