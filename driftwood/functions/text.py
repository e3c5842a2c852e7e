"""CSV cell handling as native column expressions.

A raw line is split into fields with one quote-aware regular expression, so
the parse runs inside the JVM and needs no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts read as missing, the default NA set of the pandas CSV reader
# (the empty string included).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# One field after a leading comma: either a double-quoted field (doubled
# quotes inside) that ends at a comma or the end of the line, or plain text up
# to the next comma.  Possessive quantifiers keep matching linear.
_FIELD_PATTERN = r',("(?:[^"]|"")*+"(?=,|$)|[^,]*+)'


def split_csv_line(line: Column) -> Column:
    """Raw fields of a comma-separated line, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def unquote_field(field: Column) -> Column:
    """Strip the outer quotes of a quoted field and undo doubled quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(field, r'^"', ""), r'"$', ""), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def null_if_missing(value: Column) -> Column:
    """NULL for missing-value tokens, the text unchanged otherwise."""
    return F.when(value.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(value)


def cell_value(field: Column) -> Column:
    """Unquoted cell text, NULL for missing-value tokens and absent cells."""
    return null_if_missing(unquote_field(field))


def mangle_duplicate_names(names: Column) -> Column:
    """Give repeated names a '.1', '.2', ... suffix on later occurrences."""
    def earlier(name, i):
        return F.size(F.filter(F.slice(names, 1, i), lambda x: x == name))

    return F.transform(
        names,
        lambda name, i: F.when((i == 0) | (earlier(name, i) == 0), name)
        .otherwise(F.concat(name, F.lit("."), earlier(name, i).cast("string"))))
