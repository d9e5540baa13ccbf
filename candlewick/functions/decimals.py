"""Conversion of double measures to the decimal type history tables store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HISTORY_DECIMAL = "decimal(38,18)"

# Magnitude from which a value no longer fits the 20 integer digits of decimal(38,18).
DECIMAL_LIMIT = 1e20


def history_decimal(x: Column) -> Column:
    """A double as ``decimal(38,18)``: its shortest decimal text rounded half up to 18
    places. NULL, NaN, infinities and magnitudes of 10^20 or more give NULL."""
    ok = x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(DECIMAL_LIMIT))
    return F.when(ok, x.cast("string").cast(HISTORY_DECIMAL))
