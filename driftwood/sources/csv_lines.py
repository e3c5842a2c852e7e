"""Lenient CSV parsing of line tables.

Raw drops arrive as ``(file_name, line_no, line)`` rows.  Each file carries its
own header (its smallest ``line_no``), so files with different column orders or
extra and missing columns are read by name, not by position.  The parse never
shuffles the lines: headers are reduced to one row per file with a partial
aggregate and joined back, broadcast when the file count is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions.text import (
    cell_value, mangle_duplicate_names, split_csv_line, unquote_field)
from driftwood.operators.joins import broadcast_if_small


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: header line number and its parsed, de-duplicated names."""
    first = (lines.groupBy("file_name")
             .agg(F.min(F.struct("line_no", "line")).alias("h")))
    names = F.transform(split_csv_line(F.col("h.line")), lambda f: unquote_field(f))
    return first.select(
        "file_name",
        F.col("h.line_no").alias("header_no"),
        mangle_duplicate_names(names).alias("header"))


def checked_headers(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """File headers, restricted to ``files`` if given, broadcast when the file
    count is within bounds."""
    headers = file_headers(lines.select("file_name", "line_no", "line"))
    if files is not None:
        headers = headers.join(files.select("file_name").distinct(), "file_name", "left_semi")
    return broadcast_if_small(headers)


def split_lines(lines: DataFrame) -> DataFrame:
    """Each line with its cleaned cell texts (``values``) and field count.

    The split runs once per line, on the line side of the header join: a
    filter on anything derived from the header is evaluated above the join
    and reads ``values`` as a column, so the optimizer cannot inline the
    split into every predicate that depends on it.
    """
    fields = split_csv_line(F.col("line"))
    return (lines.select("file_name", "line_no", "line", fields.alias("fields"))
            .select("file_name", "line_no", "line",
                    F.transform("fields", cell_value).alias("values"),
                    F.size("fields").alias("n_fields")))


def parsed_lines(lines: DataFrame, files: DataFrame | None = None,
                 headers: DataFrame | None = None) -> DataFrame:
    """Attach each data line's file header and parsed cells.

    Returns ``file_name, line_no, line, header, values, n_fields, blank,
    too_long``; ``values`` holds the cleaned cell texts.
    ``files`` optionally restricts the parse to the file names it lists: the
    lines of other files are dropped by a semi join before anything is
    split.  ``headers`` reuses headers computed by :func:`checked_headers`.
    """
    lines = lines.select("file_name", "line_no", "line")
    if files is not None:
        wanted = broadcast_if_small(files.select("file_name").distinct())
        lines = lines.join(wanted, "file_name", "left_semi")
    if headers is None:
        headers = checked_headers(lines)
    return (split_lines(lines).join(headers, "file_name")
            .where(F.col("line_no") > F.col("header_no"))
            .drop("header_no")
            .withColumn("blank", F.col("line") == "")
            .withColumn("too_long", ~F.col("blank") & (F.col("n_fields") > F.size("header"))))


def kept_lines(parsed: DataFrame) -> DataFrame:
    """Data lines a lenient reader keeps: not blank and no wider than the header."""
    return parsed.where(~F.col("blank") & ~F.col("too_long"))


def has_column(name: str) -> Column:
    """True when the line's file header holds ``name``."""
    return F.array_contains(F.col("header"), name)


def cell(name: str) -> Column:
    """Cell under header ``name``: NULL when absent, padded or a missing token."""
    pos = F.array_position(F.col("header"), name)
    return F.when(pos > 0, F.try_element_at(F.col("values"), pos.cast("int")))


def cells_long(kept: DataFrame) -> DataFrame:
    """One row per kept data line and header position: column name and value."""
    zipped = F.arrays_zip(F.col("header").alias("column_name"), F.col("values").alias("value"))
    return (kept.select("file_name", "line_no", F.explode(zipped).alias("c"))
            .where(F.col("c.column_name").isNotNull())
            .select("file_name", "line_no", "c.column_name", "c.value"))


def cells_wide(kept: DataFrame, columns: list[str]) -> DataFrame:
    """One row per kept data line with the listed columns aligned by header name."""
    return kept.select("file_name", "line_no", *[cell(c).alias(c) for c in columns])
