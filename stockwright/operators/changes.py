"""Apply an ordered CDC feed of inserts, updates and deletes to a table, primarily inventory.

No per-row loop is needed. A row exists after an INSERT and does not after a DELETE, whether or not
that change was rejected. The last INSERT or DELETE before a change therefore determines whether it
applies, and two running columns resolve the whole feed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    stack,
    struct,
    when,
)

from stockwright.functions.amounts import or_zero, calculate_value
from stockwright.functions.logic import first_match, null_as_false
from stockwright.functions.stock import build_stock_struct
from stockwright.operators.keyed import (
    first_per_key,
    last_per_key,
    top_per_group,
    union_all,
)
from stockwright.operators.ordering import range_partition_and_sort
from stockwright.schemas import INVENTORY, INVENTORY_CHANGES, Table

OPERATIONS = ("INSERT", "UPDATE", "DELETE")

_STOCK_METRICS = ("stock_rows", "units", "stock_value")


def is_operation(*operations: str) -> Column:
    return null_as_false(col("operation_type").isin(*operations))


def is_applied() -> Column:
    return col("refusal").isNull()


def validate_changes(changes: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the outcome of each distinct change when all are applied in ``change_seq`` order.

    Each change gets a rejection reason (``refusal``, null if applied) and a before image
    (``old_row``, null if the id does not exist at that point). Only row existence is checked, not
    business rules.
    """
    feed = changes.select(*INVENTORY_CHANGES.columns).distinct()
    row_exists = col("old_row").isNotNull()
    rejection_reason = first_match(
        [
            (col("inventory_id").isNull(), "MISSING_ID"),
            (~is_operation(*OPERATIONS), "UNKNOWN_OPERATION"),
            (is_operation("INSERT") & row_exists, "ALREADY_PRESENT"),
            (~is_operation("INSERT") & ~row_exists, "NOT_PRESENT"),
        ]
    )
    with_before_images = with_old_row(feed, inventory, INVENTORY, is_valid=lit(True))
    return with_before_images.select(
        *INVENTORY_CHANGES.columns, rejection_reason.alias("refusal"), "old_row"
    )


def with_old_row(
    feed: DataFrame, target: DataFrame, table: Table, is_valid: Column
) -> DataFrame:
    """Add the before image (``old_row``) to each change of a keyed table, null if there is none.

    A change applies if it ``is_valid`` and its key is absent for an INSERT or present otherwise.
    """
    (key,) = table.key
    row_struct = struct(*(name for name in table.columns if name != key))
    initial_rows = target.select(key, row_struct.alias("opening_row"))
    sorted_changes = range_partition_and_sort(
        feed.join(initial_rows, key, "left"), ["change_seq"], within=[key]
    )
    is_eligible = col(key).isNotNull() & is_operation(*OPERATIONS) & is_valid
    exists_after = when(is_eligible & ~is_operation("UPDATE"), is_operation("INSERT"))
    exists_before = coalesce("left_present", col("opening_row").isNotNull())
    should_apply = is_eligible & (exists_before != is_operation("INSERT"))
    with_prior_state = (
        sorted_changes.running(previous={"left_present": exists_after})
        .running(previous={"written_row": when(should_apply, row_struct)})
        .rows
    )
    old_row = when(exists_before, coalesce("written_row", "opening_row"))
    return with_prior_state.select(*feed.columns, old_row.alias("old_row"))


def build_change_edits(outcomes: DataFrame) -> DataFrame:
    """Convert the applied changes to inventory edits, sequenced by ``change_seq``."""
    new_row = when(~is_operation("DELETE"), build_stock_struct()).alias("new_row")
    return outcomes.filter(is_applied()).select(
        "inventory_id", "change_seq", "changed_by", "changed_at", "old_row", new_row
    )


def rows_before(superseded: DataFrame, key: str = "inventory_id") -> DataFrame:
    """Return the before image (``old_row``) of the earliest ``superseded`` outcome for each key."""
    before_images = superseded.select(key, "change_seq", "old_row")
    return first_per_key(before_images, [key], ["change_seq"]).drop("change_seq")


def roll_back_rows(
    target: DataFrame, before_images: DataFrame, key: str = "inventory_id"
) -> DataFrame:
    """Return ``target`` with the before images from ``rows_before`` restored."""
    restored = before_images.filter(col("old_row").isNotNull()).select(key, "old_row.*")
    return target.join(before_images, key, "left_anti").unionByName(restored)


def build_rollback_edits(inventory: DataFrame, before_images: DataFrame) -> DataFrame:
    """Build the inventory edits that restore the before images from ``rows_before``."""
    current = inventory.select("inventory_id", build_stock_struct().alias("old_row"))
    return (
        before_images.withColumnRenamed("old_row", "new_row")
        .join(current, "inventory_id", "left")
        .filter(~col("old_row").eqNullSafe(col("new_row")))
    )


def with_applied_counts(inventory: DataFrame, history: DataFrame) -> DataFrame:
    """Add the number of applied changes per id, using each outcome's latest revision."""
    counts = (
        history.groupBy("inventory_id", "change_seq")
        .agg(max_by(is_applied(), "revision").alias("applied"))
        .groupBy("inventory_id")
        .agg(count_if("applied").alias("applied_changes"))
    )
    return inventory.join(counts, "inventory_id", "left").fillna({"applied_changes": 0})


def get_latest_changes(changes: DataFrame, limit_per_operation: int = 100) -> DataFrame:
    """Return the latest distinct changes per operation, applied or not, with their ``position``."""
    output_columns = [
        "change_seq",
        "inventory_id",
        "current_stock",
        "changed_by",
        "changed_at",
    ]
    entries = changes.filter(col("operation_type").isin(*OPERATIONS))
    latest_changes = top_per_group(
        entries.select("operation_type", *output_columns).distinct(),
        ["operation_type"],
        [desc("changed_at"), desc("change_seq")],
        limit_per_operation,
    )
    return latest_changes.select("operation_type", "position", *output_columns)


def build_daily_snapshots(changes: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each location's end-of-day row count, units and value for every date with changes.

    The inventory table is never copied per day. Each row version is added to its location's totals
    when it takes effect and subtracted when the next one does; a running sum of these deltas gives
    the snapshots.
    """
    snapshot_date = col("changed_at").cast("date").alias("snapshot_date")
    sorted_dates = range_partition_and_sort(
        changes.select(snapshot_date).distinct(), ["snapshot_date"]
    )
    day_numbers = sorted_dates.numbered("day")
    changed_states = build_change_edits(validate_changes(changes, inventory)).select(
        "inventory_id", "change_seq", snapshot_date, _stock_metrics(col("new_row"))
    )
    end_of_day_states = last_per_key(
        changed_states, ["inventory_id", "snapshot_date"], ["change_seq"]
    )
    # The existing table is the state on day 0, which is excluded from the output.
    initial_states = inventory.select(
        "inventory_id", lit(0).alias("day"), _stock_metrics(build_stock_struct())
    )
    states = union_all(
        [initial_states, end_of_day_states.join(day_numbers, "snapshot_date")]
    )
    location_window = Window.partitionBy("location_id").orderBy("day")
    valid_until = lead("day", default=sorted_dates.count + 1).over(location_window) - 1
    running_totals = _compute_daily_deltas(states).select(
        "location_id",
        sequence("day", valid_until).alias("days"),
        *(F.sum(name).over(location_window).alias(name) for name in _STOCK_METRICS),
    )
    return (
        running_totals.filter(col("stock_rows") > 0)
        .withColumn("day", explode("days"))
        .join(day_numbers, "day")
        .select("snapshot_date", "location_id", *_STOCK_METRICS)
    )


def _stock_metrics(row: Column) -> Column:
    """Return a row's contribution to its location's totals as ``held``, or null for a null row."""
    contribution = struct(
        row["location_id"].alias("location_id"),
        lit(1).alias("stock_rows"),
        or_zero(row["current_stock"]).alias("units"),
        or_zero(calculate_value(row["current_stock"], row["unit_cost"])).alias(
            "stock_value"
        ),
    )
    return when(row.isNotNull(), contribution).alias("held")


def _compute_daily_deltas(states: DataFrame) -> DataFrame:
    """Compute daily metric deltas per location from at most one state per inventory row and day."""
    inventory_window = Window.partitionBy("inventory_id").orderBy("day")
    # A change with a later date but a lower sequence number than another never takes effect.
    effective_states = states.withColumn(
        "latest_seq", F.max("change_seq").over(inventory_window)
    ).filter(col("change_seq").eqNullSafe(col("latest_seq")))
    transitions = effective_states.withColumn(
        "given_up", lag("held").over(inventory_window)
    )
    signed_metrics = stack(lit(2), lit(1), col("held"), lit(-1), col("given_up"))
    return (
        transitions.select("day", signed_metrics.alias("sign", "held"))
        .filter(col("held").isNotNull())
        .groupBy("held.location_id", "day")
        .agg(
            *(
                F.sum(col("sign") * col(f"held.{name}")).alias(name)
                for name in _STOCK_METRICS
            )
        )
    )
