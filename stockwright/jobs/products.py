"""Jobs that atomically cascade product renames and deletes across all tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from stockwright.jobs.records import audit_stock_edits
from stockwright.jobs.runs import Run, restartable, run_concurrently
from stockwright.operators import product_keys
from stockwright.schemas import TABLES
from stockwright.sources.scratch import pin
from stockwright.sources.warehouse import Draft

# All tables with a product id, except stock_reconciliation, which mirrors the inbound files.
PRODUCT_TABLES = [
    name
    for name, table in TABLES.items()
    if "product_id" in table.columns and name != "stock_reconciliation"
]
# The product tables that exist in every warehouse.
CORE_TABLES = [
    "products",
    "inventory_master",
    "inventory_transactions",
    "po_line_items",
]


class IntegrityError(RuntimeError):
    """Raised when rewritten tables fail the integrity check. Nothing is committed."""


@restartable()
def rename_products(
    tables: Draft, run: Run, proposals: DataFrame | None = None
) -> None:
    """Rename product ids in the product master and all dependent tables.

    ``proposals`` maps ``old_id`` to ``new_id`` and defaults to repairing ids that contain a slash.
    Each proposal's outcome is written to ``product_renames``. Commits only if row counts are
    unchanged, no rows are newly orphaned and product ids remain unique.
    """
    before = _get_product_tables(tables)
    if proposals is None:
        proposals = product_keys.propose_slash_repairs(before["products"])
    validated = pin(product_keys.validate_renames(proposals, before["products"]))
    renames = product_keys.accepted_renames(validated)
    edits = product_keys.build_rename_edits(before["inventory_master"], renames)
    after, row_counts, _ = run_concurrently(
        tables,
        lambda: _rewrite_tables(
            tables, before, lambda df: product_keys.apply_renames(df, renames)
        ),
        lambda: pin(product_keys.count_rows_per_product(before)),
        lambda: audit_stock_edits(tables, run, edits),
    )
    _verify_integrity(row_counts, product_keys.count_rows_per_product(after))
    tables.replace(
        "product_renames", product_keys.with_rewritten_counts(validated, row_counts)
    )


def _verify_integrity(counts_before: DataFrame, counts_after: DataFrame) -> None:
    before = product_keys.summarize_reference_counts(counts_before)
    after = product_keys.summarize_reference_counts(counts_after)
    for name, old in before.items():
        if after[name].rows != old.rows or after[name].resolved < old.resolved:
            raise IntegrityError(f"{name} went from {old} to {after[name]}")


@restartable()
def delete_products(
    tables: Draft, run: Run, product_ids: DataFrame | None = None
) -> None:
    """Delete the given products (inactive ones by default) and cascade to all dependent rows.

    Deleted stock rows are audited. Each table's row counts, taken before the delete and from the
    written result, are stored in ``product_deletions``.
    """
    before = _get_product_tables(tables)
    if product_ids is None:
        product_ids = product_keys.get_inactive_product_ids(before["products"])
    ids_to_delete = pin(product_ids.select("product_id"))
    edits = product_keys.build_deletion_edits(before["inventory_master"], ids_to_delete)
    after, _ = run_concurrently(
        tables,
        lambda: _rewrite_tables(
            tables, before, lambda df: product_keys.exclude_products(df, ids_to_delete)
        ),
        lambda: audit_stock_edits(tables, run, edits),
    )
    tables.replace("product_deletions", product_keys.count_deleted_rows(before, after))


def _rewrite_tables(
    tables: Draft,
    before: dict[str, DataFrame],
    transform: Callable[[DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    writes = (
        partial(tables.replace, name, transform(df)) for name, df in before.items()
    )
    return dict(zip(before, run_concurrently(tables, *writes)))


def _get_product_tables(tables: Draft) -> dict[str, DataFrame]:
    return {
        name: tables[name]
        for name in PRODUCT_TABLES
        if name in CORE_TABLES or name in tables
    }
