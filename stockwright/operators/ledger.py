"""Movement ledger analytics: stock cards, turnover, consumption, and excess or idle stock."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    expr,
    greatest,
    lead,
    lit,
    substring,
    trunc,
    try_divide,
    when,
)

from stockwright.functions.amounts import or_zero, total, calculate_value
from stockwright.functions.dates import (
    between_days,
    in_last_days,
    timestamp_literal,
    month_index,
    format_month,
)
from stockwright.functions.logic import all_not_null, first_match, null_as_false
from stockwright.functions.stock import (
    is_demand,
    is_overstocked,
    has_movement_type,
    stock_delta,
)
from stockwright.operators.keyed import deduplicate_transactions
from stockwright.operators.ordering import range_partition_and_sort
from stockwright.schemas import BY_MONTH, PRODUCT_LOCATION_KEY

# A product qualifies for a class if higher-ranked products hold less than this % of total value.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def _transaction_day() -> Column:
    return col("transaction_date").cast("date")


def join_stock_movements(inventory: DataFrame, transactions: DataFrame) -> DataFrame:
    """Join each distinct movement to its inventory row, counting occurrences in ``times_sent``."""
    stock = inventory.select(
        "inventory_id", *PRODUCT_LOCATION_KEY, "current_stock", "last_movement"
    )
    movement_columns = [
        "transaction_id",
        "transaction_type",
        "quantity",
        "transaction_date",
    ]
    movements = transactions.groupBy(*PRODUCT_LOCATION_KEY, *movement_columns).agg(
        count("*").alias("times_sent")
    )
    return movements.join(stock, PRODUCT_LOCATION_KEY).select(
        *stock.columns, *movement_columns, "times_sent"
    )


def build_stock_card(inventory: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each inventory row's movements in chronological order, with a running ``balance``.

    ``current_stock`` is the opening balance. No movement is rejected, so balances can go negative.
    """
    signed_qty = or_zero(stock_delta()).alias("signed_qty")
    movements = deduplicate_transactions(
        transactions, *PRODUCT_LOCATION_KEY, "transaction_date", signed_qty
    ).join(
        inventory.select(*PRODUCT_LOCATION_KEY, "current_stock"), PRODUCT_LOCATION_KEY
    )
    time_order = [asc_nulls_last("transaction_date"), "transaction_id"]
    return (
        range_partition_and_sort(movements, time_order, within=PRODUCT_LOCATION_KEY)
        .running(totals={"position": lit(1), "net": col("signed_qty")})
        .rows.select(
            "transaction_id",
            *PRODUCT_LOCATION_KEY,
            "transaction_date",
            "position",
            "signed_qty",
            (col("current_stock") + col("net")).alias("balance"),
        )
    )


def low_stock_episodes(
    inventory: DataFrame, transactions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Find runs of consecutive days on which an inventory row closed at or below its reorder level.

    ``current_stock`` is the balance before ``start_date``. Movements are netted per day first, so
    the window functions process at most one row per inventory row and day of the period.
    """
    in_period = transactions.filter(
        between_days(col("transaction_date"), start_date, end_date)
    )
    movements = deduplicate_transactions(
        in_period,
        *PRODUCT_LOCATION_KEY,
        _transaction_day().alias("day"),
        stock_delta().alias("net"),
    )
    levels = inventory.filter(all_not_null("current_stock", "reorder_level"))
    opening_balances = levels.select(
        *PRODUCT_LOCATION_KEY,
        lit(start_date).alias("day"),
        "current_stock",
        "reorder_level",
    )
    daily_totals = (
        movements.unionByName(opening_balances, allowMissingColumns=True)
        .groupBy(*PRODUCT_LOCATION_KEY, "day")
        .agg(
            (total("net") + total("current_stock")).alias("net"),
            F.max("reorder_level").alias("reorder_level"),
        )
    )
    day_window = Window.partitionBy(*PRODUCT_LOCATION_KEY).orderBy("day")
    balance = F.sum("net").over(day_window)
    closing_balances = daily_totals.select(
        *PRODUCT_LOCATION_KEY,
        "day",
        coalesce(date_sub(lead("day").over(day_window), 1), lit(end_date)).alias(
            "until"
        ),
        balance.alias("balance"),
        null_as_false(balance <= F.max("reorder_level").over(day_window)).alias("low"),
    )
    return (
        closing_balances.withColumn(
            "recoveries", count_if(~col("low")).over(day_window)
        )
        .filter("low")
        .groupBy(*PRODUCT_LOCATION_KEY, "recoveries")
        .agg(
            F.min("day").alias("first_day"),
            F.max("until").alias("last_day"),
            (datediff(F.max("until"), F.min("day")) + 1).alias("days"),
            F.min("balance").alias("lowest_balance"),
        )
        .drop("recoveries")
    )


def inventory_turnover(
    inventory: DataFrame, transactions: DataFrame, as_of: date, days: int = 90
) -> DataFrame:
    """Compute turnover per inventory row: value issued in the period divided by stock value."""
    in_period = in_last_days(col("transaction_date"), as_of, days)
    issues = transactions.filter(has_movement_type("ISSUE") & in_period)
    issued = (
        deduplicate_transactions(issues, *PRODUCT_LOCATION_KEY, "quantity", "unit_cost")
        .groupBy(*PRODUCT_LOCATION_KEY)
        .agg(F.sum(calculate_value(F.abs("quantity"))).alias("issued_value"))
    )
    issued_value = or_zero("issued_value")
    stock_value = calculate_value("current_stock")
    turnover = when(
        stock_value > 0, issued_value.cast("double") / stock_value.cast("double")
    )
    return inventory.join(issued, PRODUCT_LOCATION_KEY, "left").select(
        *PRODUCT_LOCATION_KEY,
        issued_value.alias("issued_value"),
        stock_value.alias("stock_value"),
        turnover.alias("turnover"),
    )


def compute_monthly_consumption(
    transactions: DataFrame, products: DataFrame, locations: DataFrame
) -> DataFrame:
    """Sum units issued per location, category and month, with month-over-month change and YTD."""
    issues = transactions.filter(
        has_movement_type("ISSUE") & all_not_null("transaction_date", "quantity")
    )
    monthly_totals = (
        deduplicate_transactions(
            issues,
            *PRODUCT_LOCATION_KEY,
            trunc(_transaction_day(), "month").alias("first_day"),
            "quantity",
        )
        .groupBy(*PRODUCT_LOCATION_KEY, "first_day")
        .agg(F.sum(F.abs("quantity")).alias("units"))
        .join(products.select("product_id", "category"), "product_id")
        .groupBy(
            "location_id", "category", format_month(col("first_day")).alias("month")
        )
        .agg(F.sum("units").alias("units"))
        .join(locations, "location_id", "left_semi")
    )
    month, units = col("month"), col("units")
    month_window = Window.partitionBy("location_id", "category").orderBy(
        month_index(month)
    )
    ytd_window = Window.partitionBy(
        "location_id", "category", substring(month, 1, 4)
    ).orderBy(month)
    previous_units = F.sum(units).over(month_window.rangeBetween(-1, -1))
    return monthly_totals.select(
        "*",
        previous_units.alias("previous_units"),
        try_divide(100.0 * (units - previous_units), previous_units).alias(
            "change_pct"
        ),
        F.sum(units).over(ytd_window).alias("year_to_date_units"),
    )


def find_excess_and_idle_stock(
    inventory: DataFrame, transactions: DataFrame, as_of: date, idle_days: int = 180
) -> DataFrame:
    """Return excess stock and its value: all units if idle, otherwise those above the maximum."""
    cutoff = timestamp_literal(as_of + timedelta(days=1))
    last_outflows = (
        transactions.filter(is_demand() & (col("quantity") != 0))
        .filter(col("transaction_date") < cutoff)
        .groupBy(*PRODUCT_LOCATION_KEY)
        .agg(F.max("transaction_date").cast("date").alias("last_outflow"))
    )
    stock = col("current_stock")
    is_idle = ~null_as_false(datediff(lit(as_of), "last_outflow") <= idle_days)
    excess = when(is_idle, stock).otherwise(stock - col("max_stock_level"))
    return (
        inventory.filter(stock > 0)
        .join(last_outflows, PRODUCT_LOCATION_KEY, "left")
        .filter(is_idle | is_overstocked())
        .select(
            *PRODUCT_LOCATION_KEY,
            "last_outflow",
            when(is_idle, "idle").otherwise("overstock").alias("reason"),
            excess.alias("excess_units"),
            calculate_value(excess).alias("excess_value"),
        )
    )


def assign_abc_classes(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Rank products by issued value and classify them as A, B or C to prioritise stock control."""
    issued = (
        deduplicate_transactions(
            transactions.filter(has_movement_type("ISSUE")), "product_id", "quantity"
        )
        .groupBy("product_id")
        .agg(F.sum(F.abs("quantity")).alias("units"))
    )
    issued_value = calculate_value(or_zero("units"), greatest("unit_cost", lit(0)))
    product_values = products.join(issued, "product_id", "left").select(
        "product_id", issued_value.alias("issued_value")
    )
    sorted_products = range_partition_and_sort(
        product_values, [desc("issued_value"), "product_id"]
    )
    grand_total = sorted_products.rows.agg(F.sum("issued_value")).first()[0] or Decimal(
        0
    )
    ranked = sorted_products.running(
        totals={"position": lit(1), "cumulative_value": col("issued_value")}
    ).rows
    preceding_total = col("cumulative_value") - col("issued_value")
    class_rules = (
        (preceding_total * 100 < lit(grand_total) * percent, name)
        for name, percent in ABC_THRESHOLDS.items()
    )
    return ranked.withColumn("abc_class", first_match(class_rules, "C"))


def compute_control_totals(ledger: DataFrame) -> DataFrame:
    """Return the row count, net quantity and distinct product count per month and movement type."""
    return ledger.groupBy(
        expr(BY_MONTH.expression).alias("month"), "transaction_type"
    ).agg(
        count("*").alias("row_count"),
        total("quantity").alias("net_quantity"),
        count_distinct("product_id").alias("products"),
    )
