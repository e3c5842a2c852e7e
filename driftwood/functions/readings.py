"""Air-quality reading functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# PM2.5 band labels by colour code: below 2, [2, 3), [3, 4), and the rest.
BAND_VERY_LOW = "Very Low"
BAND_MODERATE = "Moderate"
BAND_HIGH = "High"
BAND_VERY_HIGH = "Very High"


def pm25_category(color_id: Column, null_label: str = BAND_VERY_HIGH) -> Column:
    """PM2.5 band of a numeric colour code; ``null_label`` when it is NULL.

    There is no 'Low' band, and the input is the colour code, not the
    concentration.  NaN falls through to 'Very High'.
    """
    c = color_id.cast("double")
    return (F.when(c.isNull(), F.lit(null_label))
            .when(c < 2, BAND_VERY_LOW)
            .when(c < 3, BAND_MODERATE)
            .when(c < 4, BAND_HIGH)
            .otherwise(BAND_VERY_HIGH))
