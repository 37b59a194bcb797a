from datetime import date, datetime
from random import Random

from stockwright.jobs.stock import apply_inventory_changes
from stockwright.operators import changes
from stockwright.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.rows import NEXT_RUN, RUN, collect_by_key, values


def change(operation, stock=None, **overrides):
    return {
        "operation_type": operation,
        "inventory_id": "I1",
        "current_stock": stock,
        **overrides,
    }


def assert_audit_trail_continuous(audit_df):
    images = values(audit_df, "audit_id", "old_values", "new_values")
    assert [old for _, old, _ in images[1:]] == [new for _, _, new in images[:-1]]


def test_applies_valid_changes_and_rejects_invalid_ones(warehouse_with, table):
    cases = [
        (change("INSERT", 1), "ALREADY_PRESENT"),
        (change("UPDATE", 5), None),
        (change("update", 2), "UNKNOWN_OPERATION"),
        (change("DELETE"), None),
        (change("UPDATE", 3), "NOT_PRESENT"),
        (change("DELETE"), "NOT_PRESENT"),
        (change("INSERT", 4), None),
        (change("UPDATE", None), None),
        (change("INSERT", 6, inventory_id=None), "MISSING_ID"),
    ]
    warehouse = warehouse_with(inventory_master=[{"current_stock": 5}])
    changes_df = table("inventory_changes", [record for record, _ in cases])
    for run in (RUN, NEXT_RUN):
        apply_inventory_changes(warehouse, run, changes_df.union(changes_df))

    assert collect_by_key(
        warehouse["inventory_master"], "inventory_id", "current_stock"
    ) == {"I1": None}
    assert collect_by_key(warehouse["refused_changes"], "change_seq", "refusal") == {
        seq: reason for seq, (_, reason) in enumerate(cases, start=1) if reason
    }
    audit_df = warehouse["audit_trail"]
    operations = collect_by_key(audit_df, "change_seq", "operation_type")
    assert operations == {2: "UPDATE", 4: "DELETE", 7: "INSERT", 8: "UPDATE"}
    assert_audit_trail_continuous(audit_df)


def test_late_change_triggers_replay_and_keeps_audit_trail_continuous(
    warehouse_with, table
):
    warehouse = warehouse_with(inventory_master=[{"current_stock": 5}])
    on_time = [change("UPDATE", 6, change_seq=2), change("INSERT", 7, change_seq=3)]
    apply_inventory_changes(warehouse, RUN, table("inventory_changes", on_time))
    apply_inventory_changes(
        warehouse, NEXT_RUN, table("inventory_changes", [change("DELETE")])
    )

    assert values(warehouse["inventory_master"], "current_stock") == [7]
    audit_df = warehouse["audit_trail"]
    assert [seq for _, seq in values(audit_df, "audit_id", "change_seq")] == [
        2,
        None,
        1,
        3,
    ]
    assert_audit_trail_continuous(audit_df)


def test_final_state_is_independent_of_arrival_order(
    spark, table, awkward, awkward_dir
):
    single_batch, incremental = (
        Warehouse(spark, awkward_dir).sandbox() for _ in range(2)
    )
    apply_inventory_changes(single_batch, RUN, single_batch["inventory_changes"])
    feed = awkward["inventory_changes"]
    shuffled = Random(5).sample(feed, len(feed))
    for run, batch in ((RUN, shuffled[:200]), (NEXT_RUN, shuffled[200:])):
        apply_inventory_changes(incremental, run, table("inventory_changes", batch))

    assert_same_rows(
        *(
            changes.with_applied_counts(
                warehouse["inventory_master"], warehouse["change_outcomes"]
            )
            for warehouse in (incremental, single_batch)
        )
    )


def test_snapshot_uses_highest_change_seq_as_of_snapshot_date(table):
    inventory_df = table("inventory_master", [{"current_stock": 5, "unit_cost": 2}])
    feed = [
        change("UPDATE", 6, changed_at=datetime(2025, 9, 3)),
        change("UPDATE", 7, changed_at=datetime(2025, 9, 2), location_id=None),
        change("refused", changed_at=datetime(2025, 9, 1)),
        change("DELETE", changed_at=datetime(9999, 1, 1)),
    ]
    snapshots = changes.build_daily_snapshots(
        table("inventory_changes", feed), inventory_df
    )
    assert values(
        snapshots, "snapshot_date", "location_id", "units", "stock_value"
    ) == [
        (date(2025, 9, 1), "L1", 5, 10),
        (date(2025, 9, 2), None, 7, 0),
        (date(2025, 9, 3), None, 7, 0),
    ]
