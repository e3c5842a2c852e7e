"""Numbers read from text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Digits with an optional sign, fraction and exponent; casts alone would also
# take type suffixes as in '2d'.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number(text: Column) -> Column:
    """Double from text that is written as a number; NULL for any other text."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def whole_long(text: Column) -> Column:
    """Long from text holding a whole number, also written as a decimal ('3.0');
    NULL when the text is not a whole number."""
    d = number(text)
    exact = text.try_cast("long")
    from_decimal = F.when(d.isNotNull() & (d == F.floor(d)) & (F.abs(d) < 9.2e18),
                          text.try_cast("decimal(38,10)").cast("long"))
    return F.coalesce(exact, from_decimal)
