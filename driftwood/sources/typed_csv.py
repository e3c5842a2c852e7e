"""Read folders of CSV files strictly, each file with column types of its own.

What a column of a file can be (whole numbers, numbers, timestamps or text) is
worked out from partial counts that add up over tasks, for all files at once. A
file with a record that doesn't fit fails as a whole and by name; the others are
not held up. Files with the same columns and types are then read as one table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.functions.dates import parse_strict_date
from driftwood.functions.numbers import number, whole_long
from driftwood.session import materialize
from driftwood.sources import csv_files, csv_lines

TOO_MANY_FIELDS, BAD_TIMESTAMP, UNCLOSED_QUOTE = "too_many_fields", "bad_timestamp", "unclosed_quote"
TIMESTAMPS = ("event_timestamp",)
# From narrow to wide; a column takes the first kind that all its values have.
KINDS = ["bigint", "double", "timestamp", "string"]


def real(text: Column) -> Column:
    """Double from a written number or an infinity."""
    infinite = F.lower(F.trim(text)).rlike("^[+-]?inf(inity)?$")
    return F.coalesce(number(text), F.when(infinite, text.try_cast("double")))


def typed(text: Column, kind: str) -> Column:
    """A cell as the given type, NULL if it isn't written as one."""
    readers = {"bigint": whole_long, "double": real, "date": parse_strict_date, "string": lambda t: t}
    return readers[kind](text) if kind in readers else text.try_cast(kind)


class TypedFiles(NamedTuple):
    """``records`` as parsed, and ``files``: ``file_name``, ``columns`` (name and
    type of each), and for a failed file ``reason`` and the ``line_no`` it fails at."""

    records: DataFrame
    files: DataFrame


def read_files(spark: SparkSession, folder: str, names: DataFrame,
               timestamps: tuple[str, ...] = TIMESTAMPS) -> TypedFiles:
    """Parse and judge those files of ``folder`` that ``names`` (``file_name``) lists.

    A file fails if a record has more fields than the header, if a column of
    ``timestamps`` holds something else, or if a quote never closes. Short records
    are filled with NULL. A column without a value is text.
    """
    raw, refused = csv_files.read_records(spark, folder, names)
    raw = materialize(raw, "csv-records")
    records = materialize(csv_lines.parsed_lines(raw), "parsed-records")
    cells = csv_lines.cells_long(csv_lines.kept_lines(records))
    value = F.col("value")
    moment = value.contains("-") & value.try_cast("timestamp").isNotNull()  # a time alone is none
    whole = value.try_cast("bigint").isNotNull() & value.rlike(r"^\s*[+-]?[0-9]+\s*$")
    counts = cells.groupBy("file_name", "column_name").agg(
        F.count("value").alias("n"), F.count_if(whole).alias("bigint"), F.count_if(real(value).isNotNull()).alias("double"),
        F.count_if(moment).alias("timestamp"), F.min(F.when(value.isNotNull() & ~moment, F.col("line_no"))).alias("no_timestamp"))
    kind = F.coalesce(*[F.when((F.col("n") > 0) & (F.col(k) == F.col("n")), F.lit(k)) for k in KINDS[:-1]], F.lit("string"))
    strict = F.col("column_name").isin(*timestamps)
    types = counts.groupBy("file_name").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", kind))).alias("types"),
        F.min(F.when(strict, F.col("no_timestamp"))).alias("no_timestamp"))
    long = records.where("too_long").groupBy("file_name").agg(F.min("line_no").alias("long"))
    headers = csv_lines.file_headers(raw).select("file_name", "header")
    columns = F.transform("header", lambda c: F.struct(
        c.alias("name"), F.coalesce(F.try_element_at("types", c), F.lit("string")).alias("type")))
    reason = F.when(F.col("long").isNotNull(), F.lit(TOO_MANY_FIELDS)).when(
        F.col("no_timestamp").isNotNull(), F.lit(BAD_TIMESTAMP))
    read = headers.join(types, "file_name", "left").join(long, "file_name", "left").select(
        "file_name", columns.alias("columns"), reason.alias("reason"), F.coalesce("long", "no_timestamp").alias("line_no"))
    unread = refused.select("file_name", F.lit(None).cast(read.schema["columns"].dataType).alias("columns"),
                            F.lit(UNCLOSED_QUOTE).alias("reason"), F.lit(None).cast("long").alias("line_no"))
    return TypedFiles(records, materialize(read.unionByName(unread), "typed-files"))


def typed_tables(found: TypedFiles) -> list[DataFrame]:
    """A table for each distinct list of columns and types, of the files that have
    it and didn't fail: ``file_name``, ``line_no`` and the typed columns."""
    good = found.files.where("reason is null").select("file_name", "columns")
    tables = []
    for (columns,) in good.select("columns").distinct().collect():
        same = F.to_json("columns") == F.to_json(F.array(*[
            F.struct(F.lit(c.name).alias("name"), F.lit(c.type).alias("type")) for c in columns]))
        rows = found.records.join(good.where(same).select("file_name"), "file_name", "left_semi")
        tables.append(rows.select("file_name", "line_no", *[typed(csv_lines.cell(c.name), c.type).alias(c.name) for c in columns]))
    return tables


def typed_records(found: TypedFiles) -> DataFrame:
    """All records as JSON with their files' types: ``file_name, line_no, record,
    reason``. A failed file is one row with the reason and no record."""
    failed = found.files.where("reason is not null").select(
        "file_name", "line_no", F.lit(None).cast("string").alias("record"), "reason")
    for table in typed_tables(found):
        record = F.to_json(F.struct(*[f"`{c}`" for c in table.columns[2:]]), {"ignoreNullFields": "false"})
        failed = failed.unionByName(table.select("file_name", "line_no", record.alias("record"),
                                                 F.lit(None).cast("string").alias("reason")))
    return failed
