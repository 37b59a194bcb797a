"""Database-style integrity constraints, implemented as queries that return the violations."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
)

from stockwright.functions.logic import any_of, all_not_null
from stockwright.operators.keyed import union_all
from stockwright.schemas import TABLES, Table

NOT_NULL = "not_null"
LENGTH = "length"
CHECK = "check"

MAX_KEY_COLUMNS = 3


def iter_violation_conditions(table: Table) -> Iterator[tuple[str, str, Column]]:
    """Yield (column, rule type, violation condition) per rule. Nulls only violate NOT NULL."""
    for field in table.fields:
        if field.required:
            yield field.name, NOT_NULL, col(field.name).isNull()
        if field.max_length:
            yield field.name, LENGTH, length(field.name) > field.max_length
        if field.check:
            yield field.name, CHECK, ~expr(f"{field.name} {field.check}")


def find_rule_violations(
    tables: Mapping[str, DataFrame], schemas: Iterable[Table]
) -> DataFrame:
    """Return one row per table, row id, column and violated rule, scanning each table once."""
    return union_all(
        _find_table_violations(tables[table.name], table) for table in schemas
    )


def _find_table_violations(df: DataFrame, table: Table) -> DataFrame:
    rules = list(iter_violation_conditions(table))
    violations = (
        when(
            violated, struct(lit(column).alias("column_name"), lit(rule).alias("rule"))
        )
        for column, rule, violated in rules
    )
    return (
        df.filter(any_of(violated for _, _, violated in rules))
        .select(
            lit(table.name).alias("table_name"),
            col(table.key[0]).cast("string").alias("row_id"),
            inline(array(*violations)),
        )
        .filter(all_not_null("rule"))
        .distinct()
    )


def orphans(
    df: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null values of ``column`` missing from the parent, with their row counts."""
    value_counts = (
        df.filter(all_not_null(column))
        .groupBy(col(column).alias("missing_value"))
        .agg(count("*").alias("row_count"))
    )
    parent_keys = parent.select(col(parent_key).alias("missing_value"))
    return value_counts.join(parent_keys, "missing_value", "left_anti")


def find_foreign_key_orphans(
    tables: Mapping[str, DataFrame], children: Iterable[Table]
) -> DataFrame:
    """Return the orphaned values of every foreign key declared by ``children``."""
    return union_all(
        orphans(
            tables[child.name],
            field.name,
            tables[field.parent],
            TABLES[field.parent].key[0],
        ).select(
            lit(child.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            "*",
        )
        for child in children
        for field in child.fields
        if field.parent
    )


def find_duplicate_keys(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Find the duplicate values of each named key in a single scan.

    A key has up to three columns, reported as strings in ``key1`` to ``key3``. Keys with a null in
    any column are ignored.
    """

    def build_key_struct(name: str, columns: Sequence[str]) -> Column:
        parts = [*map(col, columns), *[lit(None)] * (MAX_KEY_COLUMNS - len(columns))]
        fields = (
            part.cast("string").alias(f"key{n}")
            for n, part in enumerate(parts, start=1)
        )
        return when(
            all_not_null(*columns), struct(lit(name).alias("key_name"), *fields)
        )

    key_values = df.select(
        inline(array(*(build_key_struct(*key) for key in keys.items())))
    )
    return (
        key_values.filter(all_not_null("key_name"))
        .groupBy(*key_values.columns)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def find_unique_key_violations(
    tables: Mapping[str, DataFrame], schemas: Iterable[Table]
) -> DataFrame:
    """Return the duplicate values of every primary or unique key declared in ``schemas``."""

    def get_unique_keys(table: Table) -> dict[str, Sequence[str]]:
        keys = filter(None, [table.key, table.also_unique])
        return {f"{table.name}({', '.join(key)})": key for key in keys}

    return union_all(
        find_duplicate_keys(tables[table.name], get_unique_keys(table))
        for table in schemas
    )
