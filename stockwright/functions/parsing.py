"""Strict parsers for numeric and date strings. Invalid input becomes null.

Spark's casts accept values that are not allowed in input files (``1e3``, ``2025-1-5 junk``), so
each parser validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, trim, when

ISO_DATE = "yyyy-MM-dd"
DAY_FIRST_DATE = "dd-MM-yyyy"
US_DATE = "M/d/yyyy"

# Patterns end in \z because $ would also match before a trailing newline.
_YEAR = r"(?<year>(?!0000)[0-9]{4})"
_DATE_PATTERNS = {
    ISO_DATE: rf"^{_YEAR}-(?<month>[0-9]{{2}})-(?<day>[0-9]{{2}})\z",
    DAY_FIRST_DATE: rf"^(?<day>[0-9]{{2}})-(?<month>[0-9]{{2}})-{_YEAR}\z",
    US_DATE: rf"^(?<month>[0-9]{{1,2}})/(?<day>[0-9]{{1,2}})/{_YEAR}\z",
}
_ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"

# Maximum number of digits for each integer type in the data model.
_DIGITS = {"bigint": 10, "int": 5}


def parse_number(text: Column, sql_type: str) -> Column:
    """Parse a plain decimal string as ``sql_type``, rounding half up. Overflow returns null."""
    decimal_type = (
        f"decimal({_DIGITS[sql_type]},0)" if sql_type in _DIGITS else sql_type
    )
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(decimal_type)).cast(sql_type)


def read_int32(text: Column) -> Column:
    """Parse a 32-bit integer. Decimal points are not allowed."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse a valid date that exactly matches ``date_format``, with no surrounding characters."""
    pattern = _DATE_PATTERNS[date_format]
    if date_format == ISO_DATE:
        normalized_text = text
    else:
        normalized_text = regexp_replace(text, pattern, "${year}-${month}-${day}")
    return when(text.rlike(pattern), normalized_text.try_cast("date"))


def parse_value(text: Column, sql_type: str, date_format: str = ISO_DATE) -> Column:
    """Parse a string as any column type used in the data model."""
    if sql_type == "string":
        return text
    if sql_type in ("date", "timestamp_ntz"):
        return parse_date(text, date_format).cast(sql_type)
    return parse_number(text, sql_type)


def has_iso_shape(text: Column) -> Column:
    """Check whether a string matches the ``yyyy-MM-dd`` pattern, without validating the date."""
    return text.isNotNull() & text.rlike(_ISO_SHAPE)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))
