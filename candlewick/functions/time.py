"""Time expressions. Buckets are computed on epoch microseconds, so they are UTC
whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def hour_end(ts) -> Column:
    """Label of the hour bucket: [h, h+1) maps to h+1, so 10:00:00 becomes 11:00:00.

    This is the start of the hour plus one hour, not a ceiling.
    """
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)) + F.lit(HOUR_MICROS))


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(DAY_MICROS)).cast("int"))


def bucket_date(hour_end_col) -> Column:
    """Date of an hour bucket's start, so the bucket labelled 00:00 stays on its own day."""
    return utc_date(F.timestamp_micros(F.unix_micros(_col(hour_end_col)) - F.lit(HOUR_MICROS)))


def parse_iso_utc(text) -> Column:
    """ISO 8601 text without a zone ("2025-05-02T18:11:52" with or without a fraction)
    read as a UTC time; NULL when it does not parse. Requires a UTC session."""
    return F.try_to_timestamp(_col(text))


def iso_text(ts) -> Column:
    """UTC time as ISO text without zone: seconds always, '.ffffff' only when the
    microseconds are non-zero. Requires a UTC session."""
    c = _col(ts)
    frac = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        frac == 0, base
    ).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a time."""
    return F.unix_seconds(_col(ts))

