"""Used-car listings: normalise raw car files and conform them to the listings schema.

Header names are lower-cased and ``doors`` becomes ``car_doors``; a file whose
normalised names collide is refused.  Cells are cast to the declared types,
accepting whole-valued decimals such as ``3.0`` for long columns; a line with a
non-NULL cell that fails its cast goes to the rejects table with the column
that failed, and the other lines still load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.functions.cars import price_per_mile
from driftwood.functions.numbers import whole_long
from driftwood.functions.text import split_csv_line, unquote_field
from driftwood.operators.joins import broadcast_if_small, release_measured
from driftwood.session import ensure_checkpoint_root, materialize
from driftwood.sources import csv_lines, sinks
from driftwood.sources.files import csv_name

# Declared listings schema: column and type, in table order.
LISTING_SCHEMA = [
    ("brand", "string"), ("model", "string"), ("year", "long"),
    ("engine_size", "double"), ("fuel_type", "string"), ("transmission", "string"),
    ("mileage", "long"), ("car_doors", "long"), ("owner_count", "long"),
    ("price", "long"),
]
LISTING_COLUMNS = ["source_file", "line_no", *[c for c, _ in LISTING_SCHEMA],
                   "price_per_mile", "event_timestamp"]
# Raw header names that are renamed after lower-casing.
RENAMES = {"doors": "car_doors"}

TOO_MANY_FIELDS = "too_many_fields"
BAD_VALUE = "bad_value"
COLLIDING_NAMES = "colliding_names"


def normalised_name(raw: Column) -> Column:
    """Lower-cased header name with the ``doors`` rename applied."""
    low = F.lower(raw)
    out = low
    for old, new in RENAMES.items():
        out = F.when(low == old, F.lit(new)).otherwise(out)
    return out


def normalise_listing_headers(lines: DataFrame) -> DataFrame:
    """One row per header position of each car file: raw and normalised name,
    and whether the file has colliding normalised names."""
    names = F.transform(split_csv_line(F.col("h.line")), lambda f: unquote_field(f))
    raw = (lines.groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("h"))
           .select("file_name", F.posexplode(names).alias("pos", "raw_name")))
    norm = raw.withColumn("column_name", normalised_name(F.col("raw_name")))
    collide = (norm.groupBy("file_name", "column_name").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("file_name").agg((F.max("n") > 1).alias("collides")))
    return (norm.join(collide, "file_name")
            .select("file_name", F.col("pos").cast("long").alias("pos"),
                    "raw_name", "column_name", "collides"))


def _normalised_headers(lines: DataFrame) -> DataFrame:
    """Per-file header with normalised names; files with collisions dropped."""
    first = lines.groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("h"))
    names = F.transform(split_csv_line(F.col("h.line")),
                        lambda f: normalised_name(unquote_field(f)))
    headers = first.select("file_name", F.col("h.line_no").alias("header_no"),
                           names.alias("header"))
    distinct_ok = F.size(F.array_distinct("header")) == F.size("header")
    return broadcast_if_small(headers.where(distinct_ok))


def _cast(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    if kind == "long":
        return whole_long(text)
    return text.try_cast(kind)


def classified_listing_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines of every '.csv' car file, cast to the listings
    schema, with the first reject reason and failing column (NULL if clean)."""
    lines = lines.where(csv_name(F.col("file_name"))).select("file_name", "line_no", "line")
    headers = _normalised_headers(lines)
    parsed = csv_lines.parsed_lines(lines, headers=headers).where(~F.col("blank"))
    texts = parsed.select("file_name", "line_no", "too_long",
                          *[csv_lines.cell(c).alias(f"_t_{c}") for c, _ in LISTING_SCHEMA])
    # A struct that is unpacked as a row keeps later filters from repeating the casts.
    typed = texts.select(F.inline(F.array(F.struct(
        "*", *[_cast(F.col(f"_t_{c}"), k).alias(c) for c, k in LISTING_SCHEMA]))))
    failed = [F.when(F.col(f"_t_{c}").isNotNull() & F.col(c).isNull(), F.lit(c))
              for c, _ in LISTING_SCHEMA]
    first_failed = F.coalesce(*failed)
    return (typed
            .withColumn("reason", F.when(F.col("too_long"), F.lit(TOO_MANY_FIELDS))
                        .when(first_failed.isNotNull(), F.lit(BAD_VALUE)))
            .withColumn("column", F.when(~F.col("too_long"), first_failed))
            .drop(*[f"_t_{c}" for c, _ in LISTING_SCHEMA]))


def prepare_listings(lines: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Conformed listings rows of every raw car file, stamped with ``now``.

    ``now`` defaults to the query's current timestamp, one value per query.
    """
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    clean = classified_listing_lines(lines).where(F.col("reason").isNull())
    return clean.select(
        F.col("file_name").alias("source_file"), "line_no",
        *[c for c, _ in LISTING_SCHEMA],
        price_per_mile(F.col("price"), F.col("mileage")).alias("price_per_mile"),
        stamp.alias("event_timestamp"))


def listing_rejects(lines: DataFrame) -> DataFrame:
    """One row per rejected car data line: ``file_name, line_no, reason, column``."""
    return (classified_listing_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "column"))


def conformed_rows(classified: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Clean classified lines projected to the listings schema."""
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    clean = classified.where(F.col("reason").isNull())
    return clean.select(
        F.col("file_name").alias("source_file"), "line_no",
        *[c for c, _ in LISTING_SCHEMA],
        price_per_mile(F.col("price"), F.col("mileage")).alias("price_per_mile"),
        stamp.alias("event_timestamp"))


def prepare_listings_job(lines: DataFrame, staged_root: str, listings_path: str,
                         rejects_root: str, now: dt.datetime | None = None) -> DataFrame:
    """Normalise all raw car files, stage one CSV per file, replace the
    listings table once with every file's rows and quarantine the rejects.

    The replacement is a new version of the table at ``listings_path``;
    earlier versions are kept.  With no '.csv' file in ``lines`` nothing is
    written and the current table is returned unchanged.  The classified
    lines are written once to the shared checkpoint folder and feed all
    three outputs.
    """
    spark = lines.sparkSession
    csv_files = lines.where(csv_name(F.col("file_name")))
    if csv_files.isEmpty():
        return sinks.read_current(spark, listings_path, LISTING_TABLE_SCHEMA)
    ensure_checkpoint_root(spark)
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    classified = materialize(classified_listing_lines(lines), "classified_listings")
    rows = conformed_rows(classified, now)
    sinks.write_staged_csv(rows, staged_root)
    table = sinks.write_version(rows, listings_path)
    rejects = (classified.where(F.col("reason").isNotNull())
               .select("file_name", "line_no", "reason", "column"))
    # A file whose header names collide is refused whole.
    refused = normalise_listing_headers(csv_files).where("collides").select(
        "file_name", F.lit(None).cast("long").alias("line_no"), F.lit(COLLIDING_NAMES).alias("reason"),
        F.lit(None).cast("string").alias("column")).distinct()
    sinks.write_quarantine(rejects.unionByName(refused), rejects_root)
    release_measured()
    return table


LISTING_TABLE_TYPES = [("source_file", "string"), ("line_no", "long"), *LISTING_SCHEMA,
                       ("price_per_mile", "double"), ("event_timestamp", "timestamp")]
LISTING_TABLE_SCHEMA = ", ".join(f"{c} {t}" for c, t in LISTING_TABLE_TYPES)
