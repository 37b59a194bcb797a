"""Apply an ordered change feed (inserts, updates and deletes) to the purchase order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from stockwright.functions.logic import any_of, first_match
from stockwright.operators.changes import OPERATIONS, is_operation, with_old_row
from stockwright.operators.integrity import CHECK, iter_violation_conditions
from stockwright.operators.keyed import flag_key_exists, last_per_key
from stockwright.schemas import ORDER_LINE_CHANGES, ORDER_LINES

APPLIED = "APPLIED"


def validate_line_changes(
    changes: DataFrame, lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate changes and add a ``verdict`` and the before image ``old_row`` (null if none).

    Changes are applied in ``change_seq`` order. An inserted or updated line must reference an
    existing product and order, and satisfy the table's CHECK constraints.
    """
    feed = changes.select(*ORDER_LINE_CHANGES.columns).distinct()
    feed = flag_key_exists(feed, products, "product_id", "known_product")
    feed = flag_key_exists(feed, orders, "po_number", "known_order")
    failed_check = any_of(
        violated
        for _, rule, violated in iter_violation_conditions(ORDER_LINES)
        if rule == CHECK
    )
    error_rules = [
        (is_operation("DELETE"), None),
        (~col("known_product"), "UNKNOWN_PRODUCT"),
        (~col("known_order"), "UNKNOWN_ORDER"),
        (failed_check, "BAD_VALUE"),
    ]
    feed = feed.withColumn("fault", first_match(error_rules))
    line_exists = col("old_row").isNotNull()
    verdict = first_match(
        [
            (col("line_id").isNull() | ~is_operation(*OPERATIONS), "BAD_CHANGE"),
            (is_operation("INSERT") & line_exists, "DUPLICATE_KEY"),
            (~is_operation("INSERT") & ~line_exists, "NOT_FOUND"),
        ],
        coalesce("fault", lit(APPLIED)),
    )
    enriched_feed = with_old_row(feed, lines, ORDER_LINES, col("fault").isNull())
    return enriched_feed.select(
        *ORDER_LINE_CHANGES.columns, verdict.alias("verdict"), "old_row"
    )


def is_applied() -> Column:
    return col("verdict") == APPLIED


def get_final_lines(outcomes: DataFrame) -> DataFrame:
    """Return the final state of each line in ``outcomes``, flagged ``deleted`` if it is absent."""
    states = outcomes.filter(col("line_id").isNotNull()).select(
        "line_id", "change_seq", _line_after()
    )
    final_states = last_per_key(states, ["line_id"], ["change_seq"])
    return final_states.select(
        "line_id", "line.*", col("line").isNull().alias("deleted")
    )


def build_change_report(outcomes: DataFrame) -> DataFrame:
    """Report the latest verdict for each change, with the resulting line and line total."""
    latest_outcomes = last_per_key(outcomes, ["change_seq"], ["revision"])
    lines = latest_outcomes.select("change_seq", "line_id", "verdict", _line_after())
    line_total = (col("line.quantity") * col("line.unit_price")).try_cast(
        "decimal(14,2)"
    )
    return lines.select(
        "change_seq", "line_id", "verdict", "line.*", line_total.alias("line_total")
    )


def _line_after() -> Column:
    new_row = when(~is_operation("DELETE"), struct(*ORDER_LINES.columns[1:]))
    return when(is_applied(), new_row).otherwise(col("old_row")).alias("line")
