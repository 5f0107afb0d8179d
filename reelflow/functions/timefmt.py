"""Time expressions: epoch conversion and the text forms the service shows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch values above this are taken to be milliseconds, not seconds.
MILLIS_THRESHOLD = 10 ** 11


def as_timestamp(value: str | Column) -> Column:
    """A UTC timestamp from text such as ``2027-01-01 00:00:00`` or a column."""
    if isinstance(value, Column):
        return value
    return F.to_timestamp(F.lit(value))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.unix_seconds(ts)


def normalize_epoch_seconds(epoch: Column) -> Column:
    """Epoch seconds from a value that may be in milliseconds."""
    return F.when(epoch > MILLIS_THRESHOLD, F.floor(epoch / 1000).cast("bigint")).otherwise(epoch)


def _micros_of_second(ts: Column) -> Column:
    return F.pmod(F.unix_micros(ts), F.lit(1_000_000))


def iso_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` only when the microseconds are non-zero."""
    micros = _micros_of_second(ts)
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def clock_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def csv_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus a fraction without trailing zeros when non-zero."""
    micros = _micros_of_second(ts)
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.when(micros == 0, clock_text(ts)).otherwise(F.concat(clock_text(ts), F.lit("."), frac))


def hour_label(ts: Column) -> Column:
    """``HH:MM`` of a timestamp."""
    return F.date_format(ts, "HH:mm")
