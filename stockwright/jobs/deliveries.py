"""The supplier delivery import job, plus standalone jobs for its individual steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stockwright.functions.dates import timestamp_literal
from stockwright.functions.identifiers import ERROR_ID
from stockwright.jobs.records import append_with_sequential_ids, last_number
from stockwright.jobs.runs import Run, restartable, run_concurrently
from stockwright.operators import deliveries
from stockwright.operators.keyed import union_all
from stockwright.operators.ordering import range_partition_and_sort
from stockwright.operators.suppliers import respell_months
from stockwright.sources.inbound import DELIVERY_FILES, FILE_ORDER, InboundSource
from stockwright.sources.scratch import pin
from stockwright.sources.warehouse import Draft, get_partitions

BATCH_PREFIX = "SD"
STAGING_TABLE = "stg_supplier_delivery"
HISTORY_TABLE = "supplier_performance"


@restartable(BATCH_PREFIX)
def import_deliveries(tables: Draft, run: Run, inbound: InboundSource) -> None:
    """Validate and stage the delivery files, then merge them into the delivery history.

    Each record is merged, superseded by a later record for the same delivery, or logged with its
    first validation error. Upserted rows are also recorded in ``merged_deliveries``.
    """
    import_records(tables, run, inbound.records(DELIVERY_FILES), "import_deliveries")


def import_records(
    tables: Draft,
    run: Run,
    records_df: DataFrame,
    job_name: str,
    keep_file_order: bool = False,
) -> None:
    """Stage records, log rejected ones and merge the latest valid version of each delivery.

    Rows with malformed dates are not staged. With ``keep_file_order``, ``delivery_origins`` tracks
    each delivery's source file and line, and records from an earlier position are not merged.
    """
    validated_df = pin(_validate_records(tables, records_df))
    batch_id = run.batch_id(BATCH_PREFIX)
    staged_df = deliveries.drop_malformed_dates(
        deliveries.build_staging_rows(validated_df, batch_id, run.at)
    )

    def merge_latest_versions() -> None:
        latest_df = deliveries.get_latest_valid_versions(validated_df, FILE_ORDER)
        if keep_file_order:
            latest_df = pin(
                deliveries.drop_superseded(latest_df, tables["delivery_origins"])
            )
            tables.upsert("delivery_origins", latest_df)
        else:
            latest_df = pin(latest_df)
        _upsert_history(tables, run, latest_df)

    run_concurrently(
        tables,
        merge_latest_versions,
        lambda: tables.replace_partitions(STAGING_TABLE, [batch_id], staged_df),
        lambda: _log_errors(
            tables, run, deliveries.get_rejected_records(validated_df), job_name
        ),
    )


def _upsert_history(tables: Draft, run: Run, latest_df: DataFrame) -> None:
    """Upsert one version per delivery, reading and writing only the affected month partitions."""
    partitions = get_partitions(HISTORY_TABLE, latest_df)
    existing_df = tables.read(HISTORY_TABLE, partitions)
    upserts_df, last_seq = deliveries.delivery_upserts(
        existing_df, latest_df, last_number(tables, HISTORY_TABLE)
    )
    batch_id = lit(run.batch_id(BATCH_PREFIX))
    merged_df = tables.append(
        "merged_deliveries", upserts_df.withColumn("batch_id", batch_id)
    )
    unchanged_df = existing_df.join(merged_df, "performance_id", "left_anti")
    tables.replace_partitions(
        HISTORY_TABLE, partitions, union_all([unchanged_df, merged_df])
    )
    tables.set_last_number(HISTORY_TABLE, last_seq)


@restartable(BATCH_PREFIX)
def validate_deliveries(tables: Draft, run: Run, inbound: InboundSource) -> None:
    """Log the records that an import would reject, without importing anything."""
    validated_df = _validate_records(tables, inbound.records(DELIVERY_FILES))
    _log_errors(
        tables,
        run,
        deliveries.get_rejected_records(pin(validated_df)),
        "validate_deliveries",
    )


@restartable(BATCH_PREFIX)
def stage_deliveries(tables: Draft, run: Run, inbound: InboundSource) -> None:
    """Stage records that pass the lookup checks, overwriting this run's batch partition."""
    batch_id = run.batch_id(BATCH_PREFIX)
    validated_df = _validate_records(tables, inbound.records(DELIVERY_FILES))
    staged_df = deliveries.build_staging_rows(validated_df, batch_id, run.at)
    tables.replace_partitions(STAGING_TABLE, [batch_id], staged_df)


@restartable(BATCH_PREFIX)
def purge_staged_batch(tables: Draft, run: Run, batch_id: str | None = None) -> None:
    """Remove rows with malformed dates from a staged batch (the latest by default)."""
    if batch_id is None:
        batch_id = tables[STAGING_TABLE].agg(F.max("batch_id")).first()[0]
    if batch_id is not None:
        cleaned_df = deliveries.drop_malformed_dates(
            tables.read(STAGING_TABLE, [batch_id])
        )
        tables.replace_partitions(STAGING_TABLE, [batch_id], cleaned_df)


@restartable(BATCH_PREFIX)
def merge_staged_deliveries(
    tables: Draft, run: Run, batch_ids: list[str] | None = None
) -> None:
    """Merge staged batches (all by default) into the delivery history in a single pass.

    Later batches take precedence. Rows that cannot be merged are logged.
    """
    validated_df = pin(
        deliveries.validate_staged_rows(
            tables.read(STAGING_TABLE, batch_ids),
            tables["purchase_orders"],
            tables["suppliers"],
        )
    )
    latest_df = deliveries.get_latest_valid_versions(
        validated_df, deliveries.STAGING_ORDER
    )
    rejected_df = deliveries.get_rejected_staged_rows(validated_df)
    run_concurrently(
        tables,
        lambda: _upsert_history(tables, run, pin(latest_df)),
        lambda: _log_errors(tables, run, rejected_df, "merge_staged_deliveries"),
    )


@restartable(BATCH_PREFIX)
def check_staged_deliveries(tables: Draft, run: Run) -> None:
    """Write each invalid staged row to ``staging_errors`` with its first validation error."""
    errors_df = deliveries.staging_errors(
        tables[STAGING_TABLE], tables["purchase_orders"], tables["suppliers"]
    )
    tables.replace("staging_errors", errors_df)


@restartable()
def respell_booking_months(tables: Draft, run: Run) -> None:
    """Normalize all parseable booking months in the delivery history to the ``Jun-25`` format."""
    tables.replace(HISTORY_TABLE, respell_months(tables[HISTORY_TABLE]))


def _validate_records(tables: Draft, records_df: DataFrame) -> DataFrame:
    orders_df = tables["purchase_orders"]
    suppliers_df = tables["suppliers"]
    return deliveries.validate_delivery_records(records_df, orders_df, suppliers_df)


def _log_errors(tables: Draft, run: Run, errors_df: DataFrame, job_name: str) -> None:
    metadata_columns = {
        "package_name": lit(job_name),
        "batch_id": lit(run.batch_id(BATCH_PREFIX)),
        "logged_ts": timestamp_literal(run.at),
    }
    sorted_df = range_partition_and_sort(errors_df, ["src_file", "line_no", "raw_line"])
    append_with_sequential_ids(
        tables, "etl_error_log", sorted_df, ERROR_ID, **metadata_columns
    )
