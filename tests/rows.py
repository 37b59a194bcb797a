"""Helpers for building small test tables and files and collecting results."""

import csv
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from stockwright.jobs.runs import Run
from stockwright.schemas import TABLES, Field

TODAY = date(2025, 8, 31)
NOON = datetime(2025, 8, 31, 12)
RUN = Run(datetime(2025, 8, 31, 2), "tester")
NEXT_RUN = Run(datetime(2025, 9, 1, 2), "tester")

INPUT_TABLES = (
    "products",
    "locations",
    "suppliers",
    "inventory_master",
    "purchase_orders",
    "po_line_items",
    "supplier_performance",
    "stg_supplier_delivery",
    "inventory_transactions",
    "transfer_requests",
    "inventory_changes",
    "inbound_file_lines",
)

# Defaults for columns a test omits. Unlisted columns are null, or 1 for required decimals.
_DEFAULT_VALUES = {
    "product_id": "P1",
    "location_id": "L1",
    "supplier_id": "S1",
    "po_number": "PO1",
    "product_name": "Bolt",
    "category": "FASTENERS",
    "weight_kg": 1,
    "automotive_grade": "Y",
    "location_name": "North Works",
    "location_type": "PLANT",
    "country": "Northland",
    "supplier_name": "Forge",
    "supplier_type": "OEM",
    "payment_terms": "net 30",
    "certification": "self-declared",
    "order_status": "DELIVERED",
    "transaction_type": "ISSUE",
    "created_by": "clerk",
    "performance_month": "2025-08",
    **dict.fromkeys(["created_date", "order_date", "expected_date"], TODAY),
    **dict.fromkeys(["delivery_date", "promised_date"], TODAY),
    **dict.fromkeys(
        ["transaction_date", "requested_at", "changed_at", "arrived_at"], NOON
    ),
}
_KEY_PREFIXES = {
    "product_id": "P",
    "location_id": "L",
    "supplier_id": "S",
    "po_number": "PO",
    "inventory_id": "I",
    "line_id": "LN",
    "performance_id": "D",
    "transaction_id": "T",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, generating missing keys (P1, P2, ...)."""
    table, rows = TABLES[name], list(rows)
    assert all(
        row.keys() <= set(table.columns) for row in rows
    ), f"unknown column of {name}"

    def get_default(field: Field, row_no: int):
        if (field.name,) == table.key:
            return (
                row_no
                if field.type == "bigint"
                else f"{_KEY_PREFIXES.get(field.name)}{row_no}"
            )
        return _DEFAULT_VALUES.get(
            field.name, 1 if field.required and "decimal" in field.type else None
        )

    return pa.table(
        {
            field.name: _to_arrow_array(
                field,
                [
                    row.get(field.name, get_default(field, n))
                    for n, row in enumerate(rows, start=1)
                ],
            )
            for field in table.fields
        }
    )


def _to_arrow_array(field: Field, values: list) -> pa.Array:
    if field.type in _ARROW_TYPES:
        return pa.array(values, _ARROW_TYPES[field.type])
    precision, scale = map(
        int, field.type.removeprefix("decimal(").rstrip(")").split(",")
    )
    decimals = [None if value is None else Decimal(str(value)) for value in values]
    return pa.array(decimals, pa.decimal128(precision, scale))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write the given tables as Parquet, plus an empty table for each omitted input."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in {*INPUT_TABLES, *tables}:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir


def land(landing_dir: Path, name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a landing directory by renaming a hidden temporary file."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(to_arrow(name, rows), landing_dir / ".incoming")
    (landing_dir / ".incoming").rename(
        landing_dir / f"{len(list(landing_dir.iterdir())):04d}.parquet"
    )


def write_file(path: Path, *records: str, ending: str = "\n") -> None:
    """Write an inbound file with a header line followed by the records."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in ("header", *records)).encode())


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as a sorted list of tuples, or scalars for a single column."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each unique key to a tuple of column values, or a scalar for a single column."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} repeats"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text (the final adaptive plan after an action on ``df``)."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_latest_complete_version(output_dir: str | Path, name: str) -> Path:
    """Find an output's latest version by its ``_COMPLETE`` marker, as an external reader would."""
    markers = (Path(str(output_dir).removeprefix("file:")) / name).glob("v*/_COMPLETE")
    return max(markers).parent


def read_extract(extract_dir: str | Path) -> list[dict]:
    """Read the records from all CSV files in an extract directory."""
    records = []
    for path in sorted(Path(str(extract_dir).removeprefix("file:")).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records.extend(csv.DictReader(csv_file))
    return records
