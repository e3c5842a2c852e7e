"""Small helpers for tests: build line tables and compare row sets."""

from __future__ import annotations

import math

import duckdb


def line_rows(files: dict[str, list[str]]) -> list[tuple[str, int, str]]:
    """``(file_name, line_no, line)`` rows from whole file texts split in lines."""
    out = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            out.append((name, i, line))
    return out


def lines_df(spark, files: dict[str, list[str]]):
    return spark.createDataFrame(line_rows(files), "file_name string, line_no long, line string")


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v if math.isinf(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(tables_dir: str, tables: list[str], sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)
