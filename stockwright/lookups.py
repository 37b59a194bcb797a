"""Look up reorder alert history and delivery batches in the stored logs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stockwright.operators.keyed import union_all
from stockwright.operators.logs import alert_history
from stockwright.sources.warehouse import Warehouse


def get_alert_history(warehouse: Warehouse, product_locations: DataFrame) -> DataFrame:
    """Return logged alerts for the given product-location pairs, with a 1-based ``position``."""
    return alert_history(warehouse["reorder_alerts"], product_locations)


def get_delivery_batch(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Return a batch's stored rows tagged by ``source``, reading only that batch's partitions.

    ``staging`` marks the staged rows, and ``error`` those that failed the latest staging
    validation. ``refused`` marks the rejected records logged by the batch's run, which have
    ``src_file``, ``line_no`` and ``raw_line`` instead of the staging columns.
    """
    snapshot = warehouse.snapshot()
    error_log = snapshot["etl_error_log"].filter(col("batch_id") == batch_id)
    sources = {
        "staging": snapshot.read("stg_supplier_delivery", [batch_id]),
        "error": snapshot.read("staging_errors", [batch_id]),
        "refused": error_log.select(
            "batch_id", "err_code", "err_column", "src_file", "line_no", "raw_line"
        ),
    }
    return union_all(
        df.select(lit(name).alias("source"), "*") for name, df in sources.items()
    )
