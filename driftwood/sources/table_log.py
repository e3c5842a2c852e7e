"""Tables that grow by whole files, with a log of what was committed.

A load writes its rows and the names of its files into folders of its own, and
then adds one numbered entry to the log. Only that entry makes the rows part of
the table, so a load that dies before leaves no trace, and readers see all of a
load or nothing. Two loads can't take the same number: the second one looks up
what the first one brought, leaves out files that are in the table by now, and
takes the next number. Which files are loaded is read from the names kept beside
the log, never from the table's rows.

Below the table's root lie ``data`` and ``names`` with a folder for each load, and
``log`` with a small JSON file for each commit.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from driftwood.sources.sinks import local_path, new_run_id, path_exists

LOAD = "load"
NAMES = "name string, load string"


@dataclass(frozen=True)
class Commit:
    """An entry of the log.

    ``path`` is set for a table that was taken over where it lies. ``replaces``
    says that the load's files supersede earlier loads of the same files.
    ``columns`` are all columns of the table from then on.
    """

    version: int
    load: str
    columns: str
    path: str | None = None
    replaces: bool = False


def put_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its whole content; False if it exists.

    The text is written beside it and then linked or renamed into place, which
    only one of several writers can do. Object stores without an atomic rename
    don't give that promise.
    """
    part = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    local = local_path(path)
    if local is not None:
        os.makedirs(os.path.dirname(local), exist_ok=True)
        part = local_path(part)
        with open(part, "x", encoding="utf-8") as out:
            out.write(text)
        try:
            os.link(part, local)
        except FileExistsError:
            return False
        finally:
            os.unlink(part)
        return True
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (part, path))
    out = source.getFileSystem(conf).create(source, False)
    out.write(bytearray(text.encode()))
    out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    try:
        files.rename(source, target, options)
    except Exception:
        source.getFileSystem(conf).delete(source, False)
        if path_exists(spark, path):
            return False
        raise
    return True


def commits(spark: SparkSession, root: str) -> list[Commit]:
    """The log, oldest entry first: one for each load, however many files it had."""
    folder = f"{root.rstrip('/')}/log"
    if not path_exists(spark, folder):
        return []
    rows = spark.read.schema("version long, load string, columns string, path string, replaces boolean").json(folder)
    return sorted((Commit(**row.asDict()) for row in rows.collect()), key=lambda c: c.version)


def widened(table: StructType, new: StructType) -> StructType:
    """The table's columns and those that only ``new`` has. A column that both
    have must have one type."""
    known = {f.name.lower(): f for f in table}
    for field in new:
        old = known.get(field.name.lower())
        if old is not None and old.dataType != field.dataType:
            raise ValueError(f"column {field.name} is {old.dataType.simpleString()} in the table "
                             f"and {field.dataType.simpleString()} in the new rows")
    more = [f for f in new if f.name.lower() not in known]
    return StructType([*table.fields, *more])


def loaded_names(spark: SparkSession, root: str, log: list[Commit] | None = None) -> DataFrame:
    """``name`` and ``load`` of every committed file, each load of it."""
    log = commits(spark, root) if log is None else log
    if not log:
        return spark.createDataFrame([], NAMES)
    done = spark.createDataFrame([(c.load,) for c in log], "load string")
    return spark.read.schema(NAMES).parquet(f"{root.rstrip('/')}/names").join(F.broadcast(done), LOAD, "left_semi").select(
        "name", LOAD)


def unloaded(names: DataFrame, root: str) -> DataFrame:
    """Those of ``names`` (``name``) that the table doesn't hold."""
    return names.select("name").distinct().join(loaded_names(names.sparkSession, root), "name", "left_anti")


def read_table(spark: SparkSession, root: str, file_col: str = "source_file", version: int | None = None) -> DataFrame:
    """The table as of its newest commit, or as of ``version``.

    Rows from before a column was added hold null there. What is committed
    later never changes a DataFrame that is read already.
    """
    log = [c for c in commits(spark, root) if version is None or c.version <= version]
    if not log:
        raise FileNotFoundError(f"no commit in {root}")
    columns = StructType.fromJson(json.loads(log[-1].columns))
    parts = [spark.read.schema(columns).parquet(c.path).withColumn(LOAD, F.lit(c.load)) for c in log if c.path]
    own = [c.load for c in log if not c.path]
    if own:
        stored = spark.read.schema(columns).parquet(f"{root.rstrip('/')}/data")
        parts.append(stored.where(F.col(LOAD).isin(own)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    if any(c.replaces for c in log):
        order = spark.createDataFrame([(c.load, c.version) for c in log], "load string, version long")
        names = loaded_names(spark, root, log).join(F.broadcast(order), LOAD)
        newest = names.groupBy("name").agg(F.max("version").alias("newest"), F.count(F.lit(1)).alias("loads")).where("loads > 1")
        stale = names.join(newest, "name").where("version < newest").select(F.col("name").alias(file_col), LOAD)
        rows = rows.join(stale, [file_col, LOAD], "left_anti")
    return rows.select(*columns.names)


def _commit(spark: SparkSession, root: str, entry: Commit) -> bool:
    return put_if_absent(spark, f"{root.rstrip('/')}/log/{entry.version:020d}.json", json.dumps(asdict(entry)))


def adopt(spark: SparkSession, root: str, path: str, file_col: str = "source_file") -> None:
    """Start a log over the Parquet table at ``path``, which stays where and as it
    is. Does nothing if the log has an entry."""
    if commits(spark, root):
        return
    table, load = spark.read.parquet(path), new_run_id()
    table.select(F.col(file_col).alias("name")).where("name is not null").distinct().write.parquet(
        f"{root.rstrip('/')}/names/{LOAD}={load}")
    _commit(spark, root, Commit(0, load, table.schema.json(), path))


def append_files(rows: DataFrame, names: DataFrame, root: str, file_col: str = "source_file",
                 replace: bool = False) -> DataFrame:
    """Commit the rows of the files ``names`` (``name``) and return the names that
    this call brought in.

    A file that is in the table already is left out with its rows, also if it
    came in while this load was running; with ``replace`` its new rows take the
    place of the old ones in the same commit instead. A file without rows counts
    as loaded too. Without a file left nothing is committed. Columns that the table
    lacks are added; a column of another type than the table's raises ValueError.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    load = new_run_id()
    rows.write.parquet(f"{root}/data/{LOAD}={load}")
    names.select("name").distinct().write.parquet(f"{root}/names/{LOAD}={load}")
    seen = -1
    while True:
        log = commits(spark, root)
        mine = spark.read.parquet(f"{root}/names/{LOAD}={load}")
        later = [c for c in log if c.version > seen]
        if later and not replace:
            left = mine.join(loaded_names(spark, root, later), "name", "left_anti")
            if left.count() < mine.count():
                kept, again = spark.read.schema(rows.schema).parquet(f"{root}/data/{LOAD}={load}"), new_run_id()
                left.write.parquet(f"{root}/names/{LOAD}={again}")
                mine = spark.read.parquet(f"{root}/names/{LOAD}={again}")
                kept.join(mine.withColumnRenamed("name", file_col), file_col, "left_semi").select(*kept.columns).write.parquet(
                    f"{root}/data/{LOAD}={again}")
                load = again
        if mine.isEmpty():
            return mine
        columns = widened(StructType.fromJson(json.loads(log[-1].columns)), rows.schema) if log else rows.schema
        seen = log[-1].version if log else -1
        if _commit(spark, root, Commit(seen + 1, load, columns.json(), replaces=replace)):
            return mine
