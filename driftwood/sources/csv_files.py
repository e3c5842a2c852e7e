"""Read folders of real CSV files as records, ready for the lenient parser.

A record ends at a line feed that no double quotes enclose, so quoted fields
keep their line breaks. Whether a line starts inside quotes follows from the
number of quotes before it, which is summed per block of a file first: a large
file is read by many tasks and never gathered in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.operators.joins import broadcast_if_small
from driftwood.session import materialize

BLOCK = ["file_name", "block"]


def sum_before(lines: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier lines of the file."""
    lines = lines.withColumn("value", value.cast("long"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*BLOCK).agg(F.sum("value").alias("own")).select(
        *BLOCK, F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy(*BLOCK).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return lines.join(broadcast_if_small(blocks), BLOCK).withColumn(
        name, F.col("base") + F.coalesce(F.sum("value").over(within), F.lit(0))).drop("base", "value")


def read_records(spark: SparkSession, folder: str, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of those CSV files in ``folder`` that ``files`` names
    (``file_name``), and the names of refused files.

    Records are ``file_name, line_no, line``; ``line_no`` is 0 for the header
    and counts the records after it. Lines may end in LF or CRLF; blank lines
    and a leading byte-order mark are left out. A file with a quote that never
    closes is refused (``file_name``) and has no records.
    """
    text = spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", "^\ufeff", "").alias("line"))
    text = text.join(broadcast_if_small(files.select("file_name")), "file_name", "left_semi")
    lines = materialize(text.withColumn("quotes", F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))),
                        "csv-lines")
    refused = lines.groupBy("file_name").agg(F.sum("quotes").alias("n")).where("n % 2 = 1").select("file_name")
    lines = lines.join(broadcast_if_small(refused), "file_name", "left_anti")
    inside = F.col("quotes_before") % 2 == 1
    kept = sum_before(lines, F.col("quotes"), "quotes_before").where(inside | ~F.col("line").isin("", "\r"))
    kept = materialize(kept.withColumn("starts", ~inside), "csv-record-lines")
    numbered = sum_before(kept, F.col("starts"), "before").withColumn(
        "line_no", F.col("before") + F.col("starts").cast("long") - 1)
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    records = numbered.groupBy("file_name", "line_no").agg(F.array_join(parts["line"], "\n").alias("line"))
    return records.withColumn("line", F.regexp_replace("line", "\r\\z", "")), refused
