"""Used-car feature functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed as-of year for car age; never the current year, so results are stable.
DEFAULT_AS_OF_YEAR = 2025
# Assumed service life in years for remaining useful life.
DEFAULT_LIFE_YEARS = 20


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double with float semantics: x/0 is signed infinity for
    x != 0, 0/0 and NULL operands are NULL."""
    n = num.cast("double")
    d = den.cast("double")
    inf = F.lit(float("inf"))
    return (F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
            .when(d == 0, F.when(n > 0, inf).when(n < 0, -inf))
            .otherwise(n / d))


def car_age(year: Column, as_of: int = DEFAULT_AS_OF_YEAR) -> Column:
    """Age in years against a fixed year; negative for newer model years."""
    return (F.lit(as_of) - year).cast("long")


def mileage_per_year(mileage: Column, age: Column, rounded: bool = True) -> Column:
    """Mileage per year of age, ``mileage / (age + 1)``.

    Rounded half-to-even at two decimals on the binary value: ``rint`` of the
    value scaled by 100, which matches NumPy's rounding exactly.
    """
    value = ratio(mileage, age + 1)
    if not rounded:
        return value
    return F.rint(value * 100) / 100


def price_per_mile(price: Column, mileage: Column) -> Column:
    """Unrounded ``price / mileage``; a stored column, never a model feature."""
    return ratio(price, mileage)


def remaining_useful_life(age: Column, life: int = DEFAULT_LIFE_YEARS) -> Column:
    """``life - age`` floored at 0 with no upper cap; NULL stays NULL."""
    x = (F.lit(life) - age).cast("long")
    return F.when(x < 0, F.lit(0).cast("long")).otherwise(x)
