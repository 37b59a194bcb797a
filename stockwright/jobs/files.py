"""Jobs for the remaining inbound files: table loads, product summary and stock reconciliation."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockwright.jobs.publishing import write_extracts
from stockwright.jobs.runs import Run, restartable, run_concurrently
from stockwright.operators import loading, product_files, stock_files
from stockwright.operators.keyed import union_all
from stockwright.schemas import INVENTORY
from stockwright.sources import inbound as files
from stockwright.sources.inbound import FILE_ORDER, InboundSource, FileLayout
from stockwright.sources.scratch import pin
from stockwright.sources.warehouse import Draft

MASTER_FILES = (files.LOCATION_FILES, files.SUPPLIER_FILES, files.PRODUCT_FILES)
# These have foreign keys to the master tables, so they are loaded second.
DEPENDENT_FILES = (files.STOCK_FILES, files.ORDER_FILES)


@restartable()
def load_tables(tables: Draft, run: Run, inbound: InboundSource) -> None:
    """Fully reload the master, stock and order tables from their inbound files.

    Loads the first valid record for each id. Every record's verdict is written to
    ``load_verdicts``, and the raw text of records that were not loaded to ``load_quarantine``.
    """

    def load(layout: FileLayout) -> DataFrame:
        typed = loading.cast_records(inbound.records(layout), layout)
        validated = pin(loading.reject_orphans(typed, layout.table, tables))
        tables.replace(
            layout.table.name, loading.get_first_valid_records(validated, layout.table)
        )
        return loading.select_verdicts(validated, layout)

    verdicts = []
    for layouts in (MASTER_FILES, DEPENDENT_FILES):
        verdicts += run_concurrently(
            tables, *(partial(load, layout) for layout in layouts)
        )
    final_verdicts = tables.replace(
        "load_verdicts", loading.mark_duplicates(union_all(verdicts))
    )
    tables.replace(
        "load_quarantine", final_verdicts.filter(col("verdict") != loading.LOADED)
    )


@restartable()
def merge_master_data(tables: Draft, run: Run, inbound: InboundSource) -> None:
    """Upsert the location, supplier, product and order files into their tables, parents first.

    The last valid record for each id overwrites the entire stored row; other rows are unchanged.
    Every record's verdict is written to ``merge_verdicts``, and the raw text of rejected records
    to ``merge_quarantine``.
    """

    def merge(layout: FileLayout) -> DataFrame:
        table = layout.table
        typed = loading.cast_records(inbound.records(layout), layout)
        rule_checked = loading.reject_rule_violations(typed, table)
        validated = pin(loading.reject_orphans(rule_checked, table, tables))
        latest = loading.get_last_valid_records(validated, table)
        compared = pin(loading.compare_with_stored(latest, tables[table.name], table))
        tables.upsert(table.name, compared.filter(col("action") != loading.UNCHANGED))
        return loading.merge_verdicts(validated, compared, layout)

    parent_verdicts = run_concurrently(
        tables, *(partial(merge, layout) for layout in MASTER_FILES)
    )
    verdicts = tables.replace(
        "merge_verdicts", union_all([*parent_verdicts, merge(files.ORDER_FILES)])
    )
    tables.replace("merge_quarantine", verdicts.filter(col("raw_line").isNotNull()))


@restartable()
def load_purchase_orders(tables: Draft, run: Run, inbound: InboundSource) -> None:
    """Rebuild the order table from the latest valid version of each order in the inbound files.

    Records that are malformed or fail validation are written to ``order_quarantine``.
    """
    layout = files.ORDER_FILES
    typed = loading.cast_records(inbound.records(layout), layout)
    validated = pin(loading.reject_failed_checks(typed, layout.table))
    run_concurrently(
        tables,
        lambda: tables.replace(
            layout.table.name, loading.get_last_valid_records(validated, layout.table)
        ),
        lambda: tables.replace(
            "order_quarantine", validated.filter(col("verdict").isNotNull())
        ),
    )


@restartable()
def summarize_products(
    tables: Draft, run: Run, inbound: InboundSource, output_dir: str | None = None
) -> None:
    """Validate the product files, summarize the valid records and list the rejected ones.

    Writes the ``summary`` and ``rejects`` extracts to the ``product_summary`` output. The summary
    is also stored in the ``product_summary`` table.
    """
    validated = pin(
        product_files.validate_product_records(inbound.records(files.PRODUCT_FILES))
    )
    summary = tables.replace(
        "product_summary", product_files.product_summary(validated)
    )
    rejects = product_files.get_rejected_products(validated)
    write_extracts(
        tables, output_dir, "product_summary", summary=summary, rejects=rejects
    )


@restartable()
def reconcile_stock(
    tables: Draft,
    run: Run,
    inbound: InboundSource,
    output_dir: str | None = None,
    threshold: int = stock_files.EXCEPTION_THRESHOLD,
) -> None:
    """Assign a route to every record in the stock files and write one extract per route.

    Writes ``exceptions``, ``reconciled`` and ``rejects`` to the ``stock_reconciliation`` output.
    All records are also stored in the ``stock_reconciliation`` table.
    """
    classified = stock_files.reconcile_stock_records(
        inbound.records(files.STOCK_FILES), threshold
    )
    routed = tables.replace("stock_reconciliation", classified)
    output_columns = [*INVENTORY.columns, "variance", "reorder_flag", "overstock_flag"]
    route = col("route")
    write_extracts(
        tables,
        output_dir,
        "stock_reconciliation",
        exceptions=routed.filter(route == stock_files.EXCEPTION).select(
            *output_columns
        ),
        reconciled=routed.filter(route == stock_files.NORMAL).select(*output_columns),
        rejects=routed.filter(route == stock_files.REJECTED).select(
            *FILE_ORDER, "raw_line"
        ),
    )
