"""File-set bookkeeping over listing tables."""

from __future__ import annotations

import datetime as dt

from driftwood.sources import files

NOW = dt.datetime(2024, 1, 1)


def _listing(spark, rows):
    return spark.createDataFrame([(f"/{f}/{n}", f, n, 1, NOW) for f, n in rows],
                                 "path string, folder string, file_name string, "
                                 "size_bytes long, modified_at timestamp")


def test_pending_example(spark):
    df = _listing(spark, [("landing", "a.csv"), ("landing", "b.csv"), ("landing", "c.txt"),
                          ("landing", "D.CSV"), ("transformed", "transformed_a.csv"),
                          ("transformed", "transformed_z.csv")])
    assert [r.file_name for r in files.pending_raw_files(df).collect()] == ["b.csv"]
    assert sorted(r.file_name for r in files.list_csv_files(df).collect()) == ["a.csv", "b.csv"]
    ready = files.ready_files(df).collect()
    assert [(r.file_name, r.raw_name) for r in ready] == [("transformed_a.csv", "a.csv")]


def test_has_work_and_publish_plan(spark):
    none = _listing(spark, [("landing", "a.csv"), ("transformed", "transformed_a.bak")])
    row = files.has_work(none).first()
    assert (row.has_work, row.n_files) == (False, 0) and not files.run_has_work(none)
    some = _listing(spark, [("transformed", "transformed_a.csv"), ("transformed", "x.CSV")])
    assert files.has_work(some).first().n_files == 1
    plan = files.publish_plan(some).collect()
    assert [(r.file_name, r.object_name) for r in plan] == [("transformed_a.csv",
                                                            "data/transformed_a.csv")]


def test_staged_names_keep_spaces(spark):
    df = _listing(spark, [("landing", " a.csv")])
    r = files.staged_names(df).first()
    assert (r.staged_name, r.object_name) == ("transformed_ a.csv", "data/transformed_ a.csv")


def test_list_folder_reads_metadata_without_recursion(spark, scratch):
    import os
    os.makedirs(f"{scratch}/landing/sub")
    for name in ["a.csv", "b.CSV", "notes.txt", "sub/c.csv"]:
        with open(f"{scratch}/landing/{name}", "w") as fh:
            fh.write("x\n")
    got = files.list_folder(spark, f"{scratch}/landing").collect()
    assert [(r.file_name, r.size_bytes) for r in got] == [("a.csv", 2)]


def test_spread_only_under_split_tables(spark, scratch):
    from driftwood.sources.tables import spread
    spark.range(0, 200000).selectExpr("id", "repeat('x', 50) AS t").coalesce(1) \
        .write.parquet(f"{scratch}/big")
    spark.range(0, 10).coalesce(1).write.parquet(f"{scratch}/tiny")
    big = spark.read.parquet(f"{scratch}/big")
    assert spread(big, max_partitions=4).rdd.getNumPartitions() == 4
    tiny = spark.read.parquet(f"{scratch}/tiny")
    assert spread(tiny, max_partitions=4).rdd.getNumPartitions() == 1
    many = spark.read.parquet(f"{scratch}/big").repartition(6)
    assert spread(many, max_partitions=4).rdd.getNumPartitions() == 6


def test_sizing_conf_scales_with_input():
    from driftwood.session import sizing_conf
    small = sizing_conf(10 * 1024 * 1024, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = sizing_conf(100 * 1024 ** 4, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (128 * 1024 ** 2)
