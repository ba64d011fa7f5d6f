"""Epoch-based time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 86_400
MICROS = 1_000_000


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_to(number: Column | str, step: Column | int) -> Column:
    """Round an integer down to a multiple of ``step``, with full 64-bit precision."""
    return _to_column(number) - F.pmod(_to_column(number), F.lit(step))


def ceil_to(number: Column | str, step: int) -> Column:
    """Round an integer up to a multiple of ``step``."""
    return floor_to(_to_column(number) + (step - 1), step)


def ceil_to_epoch_second(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch seconds, rounding up."""
    return F.unix_seconds(F.timestamp_micros(ceil_to(F.unix_micros(timestamp), MICROS)))


def time_bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned time bucket containing a timestamp."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(timestamp), seconds))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp. Adding an interval would be affected by daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss`` in UTC, truncating fractional seconds."""
    second_of_day = F.pmod(F.unix_seconds(timestamp), F.lit(DAY))
    time_parts = (
        F.floor(second_of_day / HOUR),
        F.floor(second_of_day % HOUR / 60),
        second_of_day % 60,
    )
    padded_parts = [F.lpad(part.cast("string"), 2, "0") for part in time_parts]
    return F.concat(
        utc_day(timestamp).cast("string"), F.lit("T"), F.concat_ws(":", *padded_parts)
    )
