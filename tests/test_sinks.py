"""Append-only sinks: per-file runs, table versions and what readers see."""

from __future__ import annotations

import os

from driftwood.sources import sinks


def test_newest_run_per_file_wins_and_nothing_is_deleted(spark, scratch):
    root = f"{scratch}/by_file"
    first = spark.createDataFrame([("a.csv", 1, "old"), ("b.csv", 1, "b")],
                                  "file_name string, line_no long, v string")
    sinks.write_by_file(first, root, "file_name")
    second = spark.createDataFrame([("a.csv", 1, "new"), ("a.csv", 2, "new2")],
                                   "file_name string, line_no long, v string")
    sinks.write_by_file(second, root, "file_name")
    got = sorted(tuple(r) for r in sinks.read_by_file(spark, root, "file_name")
                 .select("file_name", "line_no", "v").collect())
    assert got == [("a.csv", 1, "new"), ("a.csv", 2, "new2"), ("b.csv", 1, "b")]
    assert len([d for d in os.listdir(root) if d.startswith("run=")]) == 2
    assert spark.read.parquet(root).count() == 4


def test_versions_accumulate_and_newest_complete_is_current(spark, scratch):
    root = f"{scratch}/table"
    assert sinks.read_current(spark, root, "x long").count() == 0
    sinks.write_version(spark.range(3).withColumnRenamed("id", "x"), root)
    sinks.write_version(spark.range(5).withColumnRenamed("id", "x"), root)
    # An unfinished version (no completion marker) is never current.
    os.makedirs(f"{root}/version=99999999999999999999-zzzzzzzz")
    assert sinks.read_current(spark, root).count() == 5
    assert len([d for d in os.listdir(root) if d.startswith("version=")]) == 3


def test_measured_side_never_answers_a_later_read(spark, scratch):
    from driftwood.operators.joins import broadcast_if_small
    path = f"{scratch}/ledger"
    spark.range(3).write.parquet(path)
    assert broadcast_if_small(spark.read.parquet(path)).count() == 3
    spark.range(2).write.mode("append").parquet(path)
    assert broadcast_if_small(spark.read.parquet(path)).count() == 5


def test_materialize_writes_under_the_checkpoint_root(spark):
    from driftwood.session import checkpoint_root, materialize
    from driftwood.sources.sinks import local_path
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    out = materialize(df, "materialize_check")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))
    root = local_path(checkpoint_root(spark))
    assert all(local_path(f).startswith(root) for f in out.inputFiles())


def test_append_to_a_table_of_other_origin(spark, scratch):
    path = f"{scratch}/warehouse"
    spark.createDataFrame([(1, "old")], "id long, v string").write.parquet(path)
    new = spark.createDataFrame([(2, "new")], "id long, v string")
    assert [tuple(r) for r in sinks.append_rows(new, path).collect()] == [(2, "new")]
    assert spark.read.parquet(path).columns == ["id", "v"]
    assert spark.read.parquet(path).count() == 2
