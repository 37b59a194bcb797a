"""Date, month and period helpers. All are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    date_sub,
    element_at,
    format_string,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    substring,
    weekday,
)

from stockwright.functions.logic import first_match

MONTH_NAMES = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

# Supported booking month formats: 2025-06, 06/2025 and Jun-25.
_YEAR_FIRST_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
_MONTH_FIRST_PATTERN = r"^(0[1-9]|1[0-2])/([0-9]{4})\z"
_MONTH_NAME_PATTERN = rf"^({'|'.join(MONTH_NAMES)})-[0-9]{{2}}\z"


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def between_days(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp's date is between ``start_date`` and ``end_date``, inclusive."""
    return (timestamp >= timestamp_literal(start_date)) & (
        timestamp < timestamp_literal(end_date + timedelta(days=1))
    )


def in_last_days(timestamp: Column, end_date: date, days: int) -> Column:
    """Check whether a timestamp falls in the ``days`` days up to and including ``end_date``."""
    return between_days(timestamp, end_date - timedelta(days=days - 1), end_date)


def start_of_week(date_col: Column) -> Column:
    return date_sub(date_col, weekday(date_col))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def format_month(date_col: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring(date_col.cast("string"), 1, 7)


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring(timestamp.cast("string"), 1, 19)


def month_index(month: Column) -> Column:
    """Convert ``yyyy-MM`` to a month index that is consecutive across year boundaries."""
    return substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int")


def booking_month(text: Column) -> Column:
    """Normalize a booking month to ``yyyy-MM``, returning null for unsupported formats."""
    month_number = array_position(lit(MONTH_NAMES), substring(text, 1, 3))
    return first_match(
        [
            (text.rlike(_YEAR_FIRST_PATTERN), text),
            (
                text.rlike(_MONTH_FIRST_PATTERN),
                regexp_replace(text, _MONTH_FIRST_PATTERN, "$2-$1"),
            ),
            (
                text.rlike(_MONTH_NAME_PATTERN),
                format_string("20%s-%02d", substring(text, 5, 2), month_number),
            ),
        ]
    )


def named_month(month: Column) -> Column:
    """Convert ``yyyy-MM`` to ``MMM-yy``, e.g. ``2025-06`` to ``Jun-25``."""
    month_name = element_at(lit(MONTH_NAMES), substring(month, 6, 2).cast("int"))
    return concat(month_name, lit("-"), substring(month, 3, 2))
