"""Strict type conversions for trimmed strings. Invalid input yields null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, expr, substring, when

# MM/dd/yyyy hh:mm:ss AM or PM, from year 0001 on.
_TIME_PATTERN = (
    r"^\d\d/\d\d/(?!0000)\d{4} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]\z"
)


def to_local_time(text: Column) -> Column:
    """A time such as ``01/31/2015 09:05:00 PM`` as a timestamp without zone.

    The digits are rearranged and cast, so the session's time zone and parser policy have no effect.
    """
    timestamp_12h = concat(_format_iso_date(text), substring(text, 11, 9)).try_cast(
        "timestamp_ntz"
    )
    is_pm = substring(text, 21, 1).isin("P", "p")
    is_hour_12 = text.contains(" 12:")
    half_day_offset = is_pm.cast("int") - is_hour_12.cast("int")
    return when(
        text.rlike(_TIME_PATTERN),
        timestamp_12h + half_day_offset * expr("INTERVAL '12' HOUR"),
    )


def parse_date(text: Column) -> Column:
    """Extract the date from a valid timestamp string."""
    return when(text.rlike(_TIME_PATTERN), _format_iso_date(text).try_cast("date"))


def to_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` (ASCII case-insensitive) as a boolean."""
    return (
        when(text == "false", False)
        .when(text == "true", True)
        .when(text.rlike(r"(?i)^(?:true|false)\z"), text.try_cast("boolean"))
    )


def to_whole_number(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer."""
    return when(text.rlike(r"^\d{1,9}\z"), text.try_cast("int"))


def to_year(text: Column) -> Column:
    """Parse exactly four ASCII digits as an integer."""
    return when(text.rlike(r"^\d{4}\z"), text.try_cast("int"))


def to_degrees(text: Column, limit: float) -> Column:
    """Parse a plain decimal number in the range ``[-limit, limit]`` as a double."""
    degrees = when(text.rlike(r"^-?\d+(?:\.\d+)?\z"), text.try_cast("double"))
    return when(degrees.between(-limit, limit), degrees)


def _format_iso_date(text: Column) -> Column:
    return concat_ws(
        "-", substring(text, 7, 4), substring(text, 1, 2), substring(text, 4, 2)
    )
