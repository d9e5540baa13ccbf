"""The nightly schedule the maintenance and lookback jobs follow."""

from __future__ import annotations

import datetime as dt

# Nightly run time: 00:05 UTC.
RUN_TIME_OF_DAY = dt.time(0, 5)

LOOKBACK = dt.timedelta(days=1)


def as_timestamp(as_of: str | dt.datetime | None) -> dt.datetime:
    """``as_of`` as a naive UTC datetime; the current time if it is None."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return as_of
    return dt.datetime.fromisoformat(as_of.replace("T", " ").rstrip("Z"))


def sql_literal(ts: dt.datetime) -> str:
    """A UTC time as a Spark timestamp literal (session zone is UTC)."""
    return f"TIMESTAMP '{ts.isoformat(sep=' ')}'"
