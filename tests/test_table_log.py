"""Logged tables: each file once, whatever loads collide, die or bring new columns."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from driftwood.sources import table_log
from tests.helpers import rows_of

ROWS = "source_file string, n long"


def load(spark, root, files, columns=ROWS, **options):
    rows = spark.createDataFrame([(name, *values) for name, listed in files.items() for values in listed], columns)
    names = spark.createDataFrame([(name,) for name in files], "name string")
    return {r.name for r in table_log.append_files(rows, names, root, **options).collect()}


def test_each_file_once(spark, scratch):
    assert load(spark, scratch, {"a": [(1,), (1,)], "b": []}) == {"a", "b"}
    assert load(spark, scratch, {"a": [(9,)], "b": [(9,)], "c": [(2,)]}) == {"c"}
    assert load(spark, scratch, {"a": [(9,)]}) == set()
    assert rows_of(table_log.read_table(spark, scratch)) == [("a", 1), ("a", 1), ("c", 2)]
    assert len(table_log.commits(spark, scratch)) == 2
    names = spark.createDataFrame([("b",), ("d",), ("d",)], "name string")
    assert rows_of(table_log.unloaded(names, scratch)) == [("d",)]
    assert rows_of(table_log.read_table(spark, scratch, version=0)) == [("a", 1), ("a", 1)]


def test_loads_at_the_same_time(spark, scratch):
    def one(i):
        return load(spark, scratch, {"shared": [(i,)], f"own{i}": [(i,)]})

    with ThreadPoolExecutor(5) as pool:
        brought = list(pool.map(one, range(5)))
    assert sum("shared" in names for names in brought) == 1
    winner = next(i for i, names in enumerate(brought) if "shared" in names)
    assert rows_of(table_log.read_table(spark, scratch)) == sorted(
        [("shared", winner), *((f"own{i}", i) for i in range(5))], key=repr)
    assert [c.version for c in table_log.commits(spark, scratch)] == list(range(5))


def test_load_that_dies_before_its_commit(spark, scratch, monkeypatch):
    load(spark, scratch, {"a": [(1,)]})
    with monkeypatch.context() as patch:
        patch.setattr(table_log, "_commit", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            load(spark, scratch, {"b": [(2,)]})
    assert rows_of(table_log.read_table(spark, scratch)) == [("a", 1)]
    assert load(spark, scratch, {"b": [(2,)]}) == {"b"}
    assert rows_of(table_log.read_table(spark, scratch)) == [("a", 1), ("b", 2)]


def test_new_columns_and_type_conflicts(spark, scratch):
    load(spark, scratch, {"a": [(1,)]})
    load(spark, scratch, {"b": [("x", 2)]}, "source_file string, remark string, N long")
    assert rows_of(table_log.read_table(spark, scratch)) == [("a", 1, None), ("b", 2, "x")]
    with pytest.raises(ValueError, match="column n is bigint in the table and string"):
        load(spark, scratch, {"c": [("3",)]}, "source_file string, n string")
    assert rows_of(table_log.loaded_names(spark, scratch).select("name")) == [("a",), ("b",)]


def test_replaced_files_and_running_readers(spark, scratch):
    old = f"{scratch}/old"
    spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], ROWS).write.parquet(old)
    before = sorted(os.listdir(old))
    root = f"{scratch}/table"
    table_log.adopt(spark, root, old)
    table_log.adopt(spark, root, old)
    running = table_log.read_table(spark, root)
    assert load(spark, root, {"a": [(7,)]}, replace=True) == {"a"}
    assert rows_of(table_log.read_table(spark, root)) == [("a", 7), ("b", 3), (None, 4)]
    assert load(spark, root, {"a": [(8,), (8,)], "c": []}, replace=True) == {"a", "c"}
    assert rows_of(table_log.read_table(spark, root)) == [("a", 8), ("a", 8), ("b", 3), (None, 4)]
    assert running.agg(F.sum("n")).first()[0] == 10 and sorted(os.listdir(old)) == before


def test_no_commit(spark, scratch):
    assert load(spark, scratch, {}) == set()
    with pytest.raises(FileNotFoundError):
        table_log.read_table(spark, scratch)
