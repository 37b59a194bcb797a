import pyarrow as pa
import pyarrow.compute as pc
import pytest

from stockwright import schemas
from stockwright.jobs.products import IntegrityError, delete_products, rename_products
from stockwright.jobs.stock import apply_inventory_changes
from stockwright.operators import integrity, product_keys
from tests.comparison import assert_same_rows
from tests.rows import NEXT_RUN, RUN, collect_by_key, values


def make_product_rows(*ids):
    return [{"product_id": product_id} for product_id in ids]


@pytest.fixture
def warehouse(warehouse_with):
    return warehouse_with(
        products=[
            {"product_id": "A/", "active_status": "N"},
            *make_product_rows("B/", "BI", "C/I", "CI/"),
        ],
        inventory_master=make_product_rows("A/", "B/", "Z/"),
        inventory_transactions=make_product_rows("A/", "A/", None),
        po_line_items=make_product_rows("C/I"),
        transfer_requests=make_product_rows("A/", "Z/"),
        inventory_changes=[{"operation_type": "DELETE", "inventory_id": "I1"}],
        rnd_allocation=[
            {"allocation_id": "R1", "project_id": "J1", "product_id": "A/"}
        ],
    )


def test_rename_cascades_and_rejects_id_collisions(warehouse):
    rename_products(warehouse, RUN)
    assert collect_by_key(
        warehouse["product_renames"], "old_id", "status", "transaction_rows"
    ) == {
        "A/": ("renamed", 2),
        "B/": ("refused", 0),
        "C/I": ("refused", 0),
        "CI/": ("refused", 0),
    }
    assert values(warehouse["products"], "product_id") == [
        "AI",
        "B/",
        "BI",
        "C/I",
        "CI/",
    ]
    assert values(warehouse["inventory_master"], "product_id") == ["AI", "B/", "Z/"]
    assert values(warehouse["inventory_transactions"], "product_id") == [
        None,
        "AI",
        "AI",
    ]
    assert values(warehouse["rnd_allocation"], "product_id") == ["AI"]
    ((old, new),) = values(warehouse["audit_trail"], "old_values", "new_values")
    assert (old[:13], new[:13]) == ("Product ID=A/", "Product ID=AI")


@pytest.mark.parametrize("job", [rename_products, delete_products])
def test_job_creates_no_foreign_key_orphans(warehouse, job):
    before = integrity.find_foreign_key_orphans(
        warehouse, schemas.VALIDATED_TABLES
    ).toArrow()
    job(warehouse, RUN)
    after = integrity.find_foreign_key_orphans(warehouse, schemas.VALIDATED_TABLES)
    product_orphans_before = before.filter(pc.field("column_name") == "product_id")
    assert_same_rows(after.filter("column_name = 'product_id'"), product_orphans_before)


def test_rename_updates_before_images_restorable_by_late_changes(warehouse):
    apply_inventory_changes(warehouse, RUN, warehouse["inventory_changes"])
    rename_products(warehouse, RUN)
    assert warehouse["change_outcomes"].first().old_row.product_id == "AI"


def test_rename_is_not_published_when_integrity_check_fails(
    spark, warehouse, monkeypatch
):
    colliding_renames = spark.createDataFrame(
        pa.table({"product_id": ["B/"], "new_id": ["BI"]})
    )
    monkeypatch.setattr(
        product_keys, "accepted_renames", lambda validated: colliding_renames
    )
    with pytest.raises(IntegrityError):
        rename_products(warehouse, RUN)
    assert values(warehouse["inventory_master"], "product_id") == ["A/", "B/", "Z/"]


def test_ambiguous_rename_proposals_are_rejected(spark, warehouse):
    proposals = pa.table(
        {"old_id": ["A/", "A/", "B/", "BI"], "new_id": ["X", "Y", None, "W"]}
    )
    rename_products(warehouse, RUN, spark.createDataFrame(proposals))
    assert values(warehouse["products"], "product_id") == [
        "A/",
        "B/",
        "C/I",
        "CI/",
        "W",
    ]


def test_delete_cascades_and_is_idempotent(warehouse):
    delete_products(warehouse, RUN)
    assert collect_by_key(
        warehouse["product_deletions"], "table_name", "rows_deleted", "rows_after"
    ) == {
        "products": (1, 4),
        "inventory_master": (1, 2),
        "inventory_transactions": (2, 1),
        "po_line_items": (0, 1),
        "rnd_allocation": (1, 0),
        "transfer_requests": (1, 1),
        "inventory_changes": (0, 1),
    }
    delete_products(warehouse, NEXT_RUN)
    assert set(values(warehouse["product_deletions"], "rows_deleted")) == {0}
    assert values(warehouse["audit_trail"], "operation_type", "new_values") == [
        ("DELETE", None)
    ]


def test_integrity_checks_apply_to_rnd_tables(warehouse):
    rnd_tables = [schemas.RND_PROJECTS, schemas.RND_ALLOCATION]
    orphans = integrity.find_foreign_key_orphans(warehouse, rnd_tables)
    assert values(orphans, "column_name", "missing_value") == [("project_id", "J1")]
    violations = integrity.find_rule_violations(warehouse, rnd_tables)
    assert values(violations, "column_name", "rule") == [
        ("allocation_date", "not_null")
    ]


def test_duplicate_product_location_violates_unique_key(warehouse_with):
    warehouse = warehouse_with(inventory_master=[{}, {}, {"location_id": "L2"}])
    duplicates = integrity.find_unique_key_violations(warehouse, [schemas.INVENTORY])
    assert values(duplicates, *duplicates.columns) == [
        ("inventory_master(product_id, location_id)", "P1", "L1", None, 2)
    ]
