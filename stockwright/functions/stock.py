"""Column expressions for stock movements, stock level checks and audit images."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, rtrim, struct, trim, when

from stockwright.functions.amounts import or_zero
from stockwright.functions.logic import first_match
from stockwright.schemas import STOCK_FIELDS

# Resolves a movement field name to a column expression. Usually just ``F.col``.
FieldGetter = Callable[[str], Column]


def has_movement_type(*types: str) -> Column:
    """Check whether ``transaction_type`` exactly matches one of the given types."""
    return col("transaction_type").isin(*types)


def stock_delta(get_field: FieldGetter = col) -> Column:
    """Return a movement's signed stock change, or null for an unknown type or null quantity.

    Sites report issue quantities with either sign, but an issue always reduces stock.
    """
    transaction_type = get_field("transaction_type")
    quantity = get_field("quantity")
    return first_match(
        [
            (transaction_type == "ISSUE", -F.abs(quantity)),
            (transaction_type.isin("RECEIPT", "TRANSFER"), quantity),
        ]
    )


def is_demand() -> Column:
    """Check whether a movement counts as demand: an issue or an outbound transfer."""
    return has_movement_type("ISSUE") | (
        has_movement_type("TRANSFER") & (col("quantity") < 0)
    )


def demand_units() -> Column:
    """Return the absolute quantity for demand movements and 0 for all others."""
    return or_zero(when(is_demand(), F.abs("quantity")))


def needs_reorder() -> Column:
    """Check whether stock is at or below the reorder level, which triggers an alert."""
    return col("current_stock") <= col("reorder_level")


def is_below_reorder_level() -> Column:
    """Check whether stock is strictly below the reorder level, so there is a quantity to order."""
    return col("current_stock") < col("reorder_level")


def is_overstocked() -> Column:
    return col("current_stock") > col("max_stock_level")


def build_stock_struct(**overrides: Column) -> Column:
    """Build a struct from a stock row's fields, applying any overrides."""
    return struct(
        *(overrides.get(name, col(name)).alias(name) for name in STOCK_FIELDS)
    )


def format_audit_image(row: Column) -> Column:
    """Format a stock row struct as an audit trail string, or null if the struct is null."""
    # Audit image fields by label, in output order.
    audit_fields = {
        "Product ID": row["product_id"],
        "Location ID": row["location_id"],
        "Current Stock": row["current_stock"],
        "Reorder Level": row["reorder_level"],
        "Max Stock Level": row["max_stock_level"],
        "Safety Stock": row["safety_stock"],
        "Last Movement": row["last_movement"].cast("date"),
        "Unit Cost": _strip_zero_padding(row["unit_cost"]),
    }
    entries = (
        concat_ws("", lit(f"{label}="), value.cast("string"))
        for label, value in audit_fields.items()
    )
    return when(row.isNotNull(), concat_ws(", ", *entries))


def _strip_zero_padding(cost: Column) -> Column:
    """Strip leading and trailing zeros: 10.00, 12.50 and -0.50 become 10, 12.5 and -.5."""
    digits = rtrim(trim(F.abs(cost).cast("string"), lit("0")), lit("."))
    return first_match([(cost == 0, "0"), (cost < 0, concat(lit("-"), digits))], digits)
