"""Poisson replication against the distribution's own formula."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from driftwood.llm import mixing

DOCS = "doc_id long, text string, source string, mix_steps int"


def test_steps_are_the_cumulative_distribution(spark):
    for mean in (0.3, 2.5, 900.0):
        steps = spark.range(1).select(mixing.poisson_steps(F.lit(mean)).alias("s")).first().s
        want, total = [], 0.0
        for k in range(len(steps)):
            total += math.exp(-mean + k * math.log(mean) - math.lgamma(k + 1))
            want.append(total)
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(steps, want, strict=True))
        assert abs(steps[-1] - 1) < 1e-9


def test_sources_reach_their_targets(spark):
    # One source holds two thirds of the rows.
    docs = spark.range(12000).select(
        F.col("id").alias("doc_id"), F.lit("abcd").alias("text"),
        F.when(F.col("id") % 3 == 0, "b").otherwise("a").alias("source"), F.lit(7).alias("mix_steps"))
    rows = mixing.mix(docs, {"a": 1, "b": 3}, copy="n").collect()
    shares = Counter(r.source for r in rows)
    assert abs(len(rows) - 12000) < 500
    assert abs(shares["b"] / len(rows) - 0.75) < 0.02
    assert {r.mix_steps for r in rows} == {7}
    copies = Counter(r.doc_id for r in rows if r.source == "b")
    mean = 0.75 * 3
    for k in range(5):
        share = sum(1 for i in range(0, 12000, 3) if copies[i] == k) / 4000
        assert abs(share - math.exp(-mean) * mean ** k / math.factorial(k)) < 0.03
    again = mixing.mix(docs.repartition(7), {"a": 1, "b": 3}).collect()
    assert Counter(r.doc_id for r in again) == Counter(r.doc_id for r in rows)
    order = [r.doc_id for r in rows[:200]]
    assert order != sorted(order)


def test_odd_rows(spark):
    rows = [(1, None, None, 1), (1, None, None, 1), (None, "", "a", 2), (3, "x" * 100_000, "a", None)]
    docs = spark.createDataFrame(rows, DOCS)
    out = mixing.mix(docs)
    assert out.columns == docs.columns
    assert {tuple(r) for r in out.collect()} <= set(rows)
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.mix(docs, {"zz": 1.0}).count() == 0
