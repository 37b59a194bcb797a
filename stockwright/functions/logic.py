"""Helpers for building boolean and conditional expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def all_not_null(*column_names: str) -> Column:
    """Check whether all the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in column_names)


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression. The first true condition applies; null counts as false."""
    first_case, *other_cases = cases
    return reduce(
        lambda acc, case: acc.when(*case), other_cases, when(*first_case)
    ).otherwise(default)


def translate(value: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up a value in a small static mapping, returning null if there is no match."""
    return first_match(
        (value == key, mapped_value) for key, mapped_value in mapping.items()
    )


def is_active() -> Column:
    """Check whether a product, location or supplier is active. A null status counts as active."""
    return col("active_status").isNull() | (col("active_status") == "Y")
