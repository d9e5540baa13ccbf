"""Time-window filters of the nightly job: the one-day lookback and 14-day retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _ts(value: dt.datetime) -> Column:
    return F.to_timestamp(F.lit(value.isoformat(sep=" ")))


def since(df: DataFrame, ts_col: str, cutoff: dt.datetime, date_col: str | None = None) -> DataFrame:
    """Rows with ``ts_col >= cutoff`` (a row on the cutoff stays), no upper bound.

    When the table is partitioned by a UTC date column, pass ``date_col`` too: a filter
    on the timestamp alone prunes no partitions."""
    out = df.filter(F.col(ts_col) >= _ts(cutoff))
    if date_col:
        out = out.filter(F.col(date_col) >= F.lit(cutoff.date()))
    return out


def before(df: DataFrame, ts_col: str, cutoff: dt.datetime, date_col: str | None = None) -> DataFrame:
    """Rows with ``ts_col < cutoff``: those that retention removes."""
    out = df.filter(F.col(ts_col) < _ts(cutoff))
    if date_col:
        out = out.filter(F.col(date_col) <= F.lit(cutoff.date()))
    return out


def expired_rows(df: DataFrame, ts_col: str, cutoff: dt.datetime) -> DataFrame:
    """One row, ``expired_rows``: rows that retention at ``cutoff`` removes, repeats
    counted each time. The filter reaches the Parquet scan, so row groups that hold
    only recent rows are skipped."""
    return before(df, ts_col, cutoff).agg(F.count(F.lit(1)).alias("expired_rows"))
