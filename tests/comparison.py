"""Helpers for comparing Spark results with DuckDB SQL results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: Path | str, sql: str) -> pa.Table:
    """Run SQL in an in-process DuckDB, with a view named after each Parquet file in data_dir."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    result, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (result, expected)
    )
    assert _column_types(result) == _column_types(
        expected
    ), f"{_column_types(result)} != {_column_types(expected)}"
    assert (
        result.num_rows == expected.num_rows
    ), f"{result.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sorted_rows(result), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted
