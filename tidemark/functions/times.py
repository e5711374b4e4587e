"""Parsing and formatting of the ISO 8601 UTC timestamps used in message envelopes."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, unix_millis, when

_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"


def envelope_time_text(time: Column | str) -> Column:
    """Format a timestamp like ``2025-03-27T08:15:00.250Z``, truncated to milliseconds."""
    return date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def envelope_time(text: Column) -> Column:
    """Parse a timestamp in the exact envelope format; null if the format, date or time is invalid."""
    return _parse_utc_timestamp(text, fraction=r"\.\d{3}")


def iso_time(text: Column) -> Column:
    """Parse like :func:`envelope_time`, but with optional fractional seconds of up to six digits."""
    return _parse_utc_timestamp(text, fraction=r"(?:\.\d{1,6})?")


def lag_ms(end_time: Column | str, start_time: Column | str) -> Column:
    """Return the milliseconds between two timestamps, truncating each to milliseconds first."""
    return unix_millis(end_time) - unix_millis(start_time)


def _parse_utc_timestamp(text: Column, fraction: str) -> Column:
    return when(
        text.rlike(_DATE_AND_TIME + fraction + r"Z\z"), text.try_cast("timestamp")
    )
