"""Table definitions: columns, primary keys, constraints and foreign keys.

Parquet does not enforce constraints. They are declared once here and used by the file loader, the
integrity checks and the warehouse, which reads every table with its declared schema.
"""

from dataclasses import dataclass

PRODUCT_LOCATION_KEY = ["product_id", "location_id"]
DELIVERY_KEY = ["supplier_id", "po_number", "delivery_date"]

TIMESTAMP = "timestamp_ntz"
COST = "decimal(10,2)"
RATING = "decimal(2,1)"


@dataclass(frozen=True)
class Field:
    """A column definition. ``check`` is a SQL condition appended to its name; nulls pass it."""

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    check: str | None = None
    parent: str | None = None
    default: str | None = None


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition name and the SQL expression that computes its value."""

    name: str
    expression: str


@dataclass(frozen=True)
class Table:
    """A table definition. ``starts_empty`` allows reading the table before its first write."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    starts_empty: bool = False
    also_unique: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def row_type(self) -> str:
        """The struct type of all non-key columns."""
        non_key_fields = (field for field in self.fields if field.name not in self.key)
        return (
            "struct<"
            + ",".join(f"{field.name}:{field.type}" for field in non_key_fields)
            + ">"
        )


def _id_field(name: str, parent: str | None = None) -> Field:
    return Field(name, required=True, max_length=20, parent=parent)


def _in_check(*values: str) -> str:
    return "IN (" + ", ".join(f"'{value}'" for value in values) + ")"


def _nullable_fields(*string_columns: str, **typed_columns: str) -> tuple[Field, ...]:
    return (
        *map(Field, string_columns),
        *(Field(*column) for column in typed_columns.items()),
    )


def _output_table(
    name: str,
    fields: tuple[Field, ...],
    key: tuple[str, ...] = (),
    partitioning: Partitioning | None = None,
) -> Table:
    return Table(name, fields, key, partitioning, starts_empty=True)


def _monthly_partitioning(column: str) -> Partitioning:
    return Partitioning(
        "month", f"coalesce(left(string(date({column})), 7), 'unknown')"
    )


_ACTIVE_STATUS = Field("active_status", check=_in_check("Y", "N"), default="'Y'")

BY_MONTH = _monthly_partitioning("transaction_date")

# Master data, inventory and purchasing.

PRODUCTS = Table(
    "products",
    (
        _id_field("product_id"),
        Field("product_name", required=True, max_length=100),
        Field("category", required=True, max_length=30),
        Field("unit_cost", COST, required=True, check=">= 0"),
        Field("weight_kg", "decimal(10,3)", required=True, check="> 0"),
        Field("automotive_grade", required=True, check=_in_check("Y", "N")),
        _ACTIVE_STATUS,
        Field("created_date", "date", required=True, default="current_date()"),
        Field("last_updated_date", "date"),
    ),
    key=("product_id",),
)

LOCATIONS = Table(
    "locations",
    (
        _id_field("location_id"),
        Field("location_name", required=True, max_length=100),
        Field(
            "location_type",
            required=True,
            check=_in_check("PLANT", "WAREHOUSE", "RND_LAB"),
        ),
        Field("country", required=True, max_length=50),
        Field("specialization", max_length=100),
        Field("capacity", "bigint", check=">= 0"),
        _ACTIVE_STATUS,
    ),
    key=("location_id",),
)

# Cost per order and annual carrying rate (a fraction of inventory value) for each location.
LOCATION_COSTS = Table(
    "location_costs",
    _nullable_fields("location_id", order_cost=COST, carrying_rate="decimal(4,3)"),
    key=("location_id",),
    starts_empty=True,
)

SUPPLIERS = Table(
    "suppliers",
    (
        _id_field("supplier_id"),
        Field("supplier_name", required=True, max_length=100),
        Field("country", required=True, max_length=50),
        Field("supplier_type", required=True, check=_in_check("OEM", "AFTERMARKET")),
        Field("quality_rating", RATING, check="BETWEEN 1 AND 5"),
        Field("lead_time_days", "int", check=">= 0"),
        Field("payment_terms", required=True, max_length=30),
        Field("certification", required=True, max_length=50),
        _ACTIVE_STATUS,
    ),
    key=("supplier_id",),
)

INVENTORY = Table(
    "inventory_master",
    (
        _id_field("inventory_id"),
        _id_field("product_id", "products"),
        _id_field("location_id", "locations"),
        Field("current_stock", "bigint", check=">= 0", default="0"),
        Field("reorder_level", "bigint", check=">= 0"),
        Field("max_stock_level", "bigint", check=">= 0"),
        Field("safety_stock", "bigint", check=">= 0"),
        Field("last_movement", TIMESTAMP),
        Field("unit_cost", COST, check=">= 0"),
    ),
    key=("inventory_id",),
    also_unique=tuple(PRODUCT_LOCATION_KEY),
)

# Non-key inventory columns, which changes overwrite and audit before/after images record.
STOCK_FIELDS = INVENTORY.columns[1:]
_STOCK_TYPES = {field.name: field.type for field in INVENTORY.fields[1:]}
STOCK_ROW = INVENTORY.row_type

PURCHASE_ORDERS = Table(
    "purchase_orders",
    (
        _id_field("po_number"),
        _id_field("supplier_id", "suppliers"),
        Field("order_date", "date", required=True, default="current_date()"),
        Field("expected_date", "date", required=True),
        Field("actual_date", "date"),
        Field("total_amount", "decimal(12,2)", check=">= 0"),
        Field(
            "order_status",
            required=True,
            check=_in_check("PENDING", "DELIVERED", "CANCELLED"),
        ),
        Field("created_by", required=True, max_length=50),
    ),
    key=("po_number",),
)

ORDER_LINES = Table(
    "po_line_items",
    (
        _id_field("line_id"),
        _id_field("po_number", "purchase_orders"),
        _id_field("product_id", "products"),
        Field("quantity", "bigint", check="> 0"),
        Field("unit_price", "decimal(12,2)", check="> 0"),
    ),
    key=("line_id",),
)

DELIVERIES = Table(
    "supplier_performance",
    (
        _id_field("performance_id"),
        _id_field("supplier_id", "suppliers"),
        _id_field("po_number", "purchase_orders"),
        Field("delivery_date", "date", required=True),
        Field("promised_date", "date", required=True),
        Field("quality_rating", RATING, check="BETWEEN 1 AND 5"),
        Field("qty_delivered", "bigint", check=">= 0"),
        Field("qty_rejected", "bigint", check=">= 0"),
        Field("performance_month", required=True, max_length=7),
    ),
    key=("performance_id",),
    partitioning=_monthly_partitioning("delivery_date"),
    starts_empty=True,
)

RND_PROJECTS = Table(
    "rnd_projects",
    (
        _id_field("project_id"),
        Field("project_name", required=True, max_length=100),
        Field("product_line", max_length=50),
        Field("start_date", "date", required=True),
        Field("target_date", "date"),
        Field("budget_allocated", "decimal(14,2)", check=">= 0"),
        Field("budget_spent", "decimal(14,2)", check=">= 0"),
        Field(
            "project_status",
            check=_in_check("PLANNED", "ACTIVE", "COMPLETED", "ON_HOLD"),
        ),
        Field("description"),
    ),
    key=("project_id",),
    starts_empty=True,
)

RND_ALLOCATION = Table(
    "rnd_allocation",
    (
        _id_field("allocation_id"),
        _id_field("project_id", "rnd_projects"),
        _id_field("product_id", "products"),
        Field("allocated_qty", "bigint", check="> 0"),
        Field("allocation_date", "date", required=True),
        Field("consumed_qty", "bigint", check="> 0"),
        Field("status", max_length=20),
    ),
    key=("allocation_id",),
    starts_empty=True,
)

# Unvalidated feeds and staging tables.

TRANSACTIONS = Table(
    "inventory_transactions",
    (
        _id_field("transaction_id"),
        _id_field("product_id", "products"),
        _id_field("location_id", "locations"),
        Field(
            "transaction_type",
            required=True,
            check=_in_check("RECEIPT", "ISSUE", "TRANSFER"),
        ),
        Field("quantity", "bigint", required=True, check="<> 0"),
        Field("unit_cost", COST, check=">= 0"),
        Field("transaction_date", TIMESTAMP, required=True, default="localtimestamp()"),
        Field("reference_no", max_length=30),
        Field("created_by", required=True, max_length=50),
    ),
    key=("transaction_id",),
    partitioning=BY_MONTH,
)

TRANSFER_REQUESTS = Table(
    "transfer_requests",
    (
        Field("request_seq", "bigint", required=True),
        Field("product_id", parent="products"),
        Field("from_location", parent="locations"),
        Field("to_location", parent="locations"),
        Field("quantity", "bigint"),
        Field("approved_by"),
        Field("requested_at", TIMESTAMP, required=True),
    ),
    key=("request_seq",),
)

INVENTORY_CHANGES = Table(
    "inventory_changes",
    (
        Field("change_seq", "bigint", required=True),
        *_nullable_fields("operation_type", "inventory_id", **_STOCK_TYPES),
        Field("changed_by"),
        Field("changed_at", TIMESTAMP, required=True),
    ),
    key=("change_seq",),
)

ORDER_LINE_CHANGES = Table(
    "order_line_changes",
    (
        Field("change_seq", "bigint", required=True),
        Field("operation_type"),
        *(Field(field.name, field.type) for field in ORDER_LINES.fields),
    ),
    key=("change_seq",),
)

# Movement columns that can be corrected. Each correction lists the ones it updates in ``fields``.
CORRECTABLE_COLUMNS = [
    "transaction_type",
    "quantity",
    "unit_cost",
    "reference_no",
    "created_by",
]

MOVEMENT_CORRECTIONS = Table(
    "movement_corrections",
    (
        Field("transaction_id", required=True),
        Field("correction_seq", "bigint", required=True),
        Field("fields", "array<string>", required=True),
        *(
            Field(field.name, field.type)
            for field in TRANSACTIONS.fields
            if field.name in CORRECTABLE_COLUMNS
        ),
    ),
    key=("transaction_id", "correction_seq"),
)

FEEDS = (
    TRANSACTIONS,
    TRANSFER_REQUESTS,
    INVENTORY_CHANGES,
    ORDER_LINE_CHANGES,
    MOVEMENT_CORRECTIONS,
)

INBOUND_LINES = Table(
    "inbound_file_lines",
    _nullable_fields(
        "file_name",
        "folder",
        line_no="bigint",
        line_text="string",
        arrived_at=TIMESTAMP,
    ),
)

# Staging column names for the nine fields of a delivery file, in file order.
DELIVERY_TEXT_COLUMNS = [
    "performance_id",
    "supplier_id",
    "po_number",
    "delivery_date_txt",
    "promised_date_txt",
    "quality_rating_txt",
    "qty_delivered_txt",
    "qty_rejected_txt",
    "performance_month",
]

STAGED_DELIVERIES = _output_table(
    "stg_supplier_delivery",
    _nullable_fields("batch_id", *DELIVERY_TEXT_COLUMNS, load_ts=TIMESTAMP),
    partitioning=Partitioning("batch", "batch_id"),
)

# Log tables with sequential IDs.

STOCK_TRANSFERS = _output_table(
    "stock_transfers",
    (
        _id_field("transfer_id"),
        Field("request_seq", "bigint"),
        _id_field("product_id", "products"),
        _id_field("from_location", "locations"),
        _id_field("to_location", "locations"),
        Field("quantity", "bigint", check=">= 0"),
        Field("transfer_date", TIMESTAMP, required=True),
        Field("status", max_length=20),
        Field("approved_by", max_length=50),
    ),
    key=("transfer_id",),
)

AUDIT_TRAIL = _output_table(
    "audit_trail",
    (
        Field("audit_id", required=True, max_length=30),
        Field("change_seq", "bigint"),
        Field("table_name", required=True, max_length=50),
        Field("operation_type", required=True, max_length=20),
        Field("old_values"),
        Field("new_values"),
        Field("changed_by", max_length=50),
        Field("change_date", TIMESTAMP),
    ),
    key=("audit_id",),
)

REORDER_ALERTS = _output_table(
    "reorder_alerts",
    (
        Field("alert_id", required=True, max_length=30),
        _id_field("product_id"),
        _id_field("location_id"),
        Field("current_stock", "bigint", required=True),
        Field("reorder_level", "bigint", required=True),
        Field("alerted_on", TIMESTAMP, required=True),
        Field("created_by", max_length=50),
    ),
    key=("alert_id",),
)

ERROR_LOG = _output_table(
    "etl_error_log",
    (
        Field("err_id", "bigint", required=True),
        *_nullable_fields("package_name", "batch_id", "src_file", line_no="bigint"),
        *_nullable_fields(
            "err_stage", "err_code", "err_column", "err_message", "raw_line"
        ),
        *_nullable_fields(occurrences="bigint", logged_ts=TIMESTAMP),
    ),
    key=("err_id",),
)

RUN_LOG = _output_table(
    "etl_run_log",
    (
        Field("run_id", "bigint", required=True),
        *_nullable_fields("package_name", start_ts=TIMESTAMP, end_ts=TIMESTAMP),
        *_nullable_fields("status", "message"),
    ),
    key=("run_id",),
)

# Tables written by batch and streaming jobs: results, quarantined records and recovery state.

_FILE_POSITION_FIELDS = _nullable_fields("file_name", line_no="bigint")
_LOAD_RESULT_FIELDS = (
    Field("folder"),
    *_FILE_POSITION_FIELDS,
    *_nullable_fields("record_id", "verdict", "raw_line"),
)
_ERROR_FIELDS = _nullable_fields(error_code="int", error_reason="string")
_NEW_STOCK = Field("new_stock", "bigint")
_REVISION = Field("revision", "int")
_PROCESSED_MOVEMENT_FIELDS = _nullable_fields(
    "transaction_id", *PRODUCT_LOCATION_KEY, transaction_date=TIMESTAMP, effect="bigint"
)

_JOB_TABLES = (
    # Each recalculated inventory row before the update, with the inputs to its new reorder level.
    _output_table(
        "reorder_points",
        (
            *_nullable_fields("inventory_id", **_STOCK_TYPES),
            *_nullable_fields(
                avg_daily="double", sd_daily="double", lead_time="double"
            ),
            *_nullable_fields(new_level="bigint", alert="boolean"),
        ),
        key=("inventory_id",),
    ),
    _output_table(
        "reorder_messages",
        (
            *_nullable_fields(*PRODUCT_LOCATION_KEY, "product_name", "location_name"),
            *_nullable_fields(
                current_stock="bigint", reorder_level="bigint", message="string"
            ),
        ),
    ),
    # Demand per product, location and day from each ledger append; sum the rows for daily totals.
    _output_table(
        "demand_increments",
        _nullable_fields(*PRODUCT_LOCATION_KEY, demand_date="date", qty_out="bigint"),
        partitioning=_monthly_partitioning("demand_date"),
    ),
    # Deduplicated movements before validation, then split by validation result.
    _output_table("movement_ledger", TRANSACTIONS.fields, TRANSACTIONS.key, BY_MONTH),
    _output_table(
        "posted_transactions",
        (*TRANSACTIONS.fields, _NEW_STOCK),
        TRANSACTIONS.key,
        BY_MONTH,
    ),
    _output_table(
        "refused_transactions",
        (*TRANSACTIONS.fields, _NEW_STOCK, *_ERROR_FIELDS),
        TRANSACTIONS.key,
        BY_MONTH,
    ),
    # Posting outcome counts per run or micro-batch; sum the rows for totals.
    _output_table(
        "posting_counts",
        _nullable_fields(
            "location_id", error_code="int", transactions="bigint", units="bigint"
        ),
    ),
    # Outcome history for each request or change. The highest revision is the current outcome.
    _output_table(
        "transfer_outcomes",
        (
            *TRANSFER_REQUESTS.fields,
            *_ERROR_FIELDS,
            *_nullable_fields(source_stock="bigint", destination_stock="bigint"),
            *_nullable_fields(source_moved=TIMESTAMP, destination_moved=TIMESTAMP),
            _REVISION,
        ),
    ),
    _output_table(
        "change_outcomes",
        (
            *INVENTORY_CHANGES.fields,
            *_nullable_fields("refusal", old_row=STOCK_ROW),
            _REVISION,
        ),
    ),
    _output_table("refused_changes", (*INVENTORY_CHANGES.fields, Field("refusal"))),
    _output_table(
        "line_change_outcomes",
        (
            *ORDER_LINE_CHANGES.fields,
            *_nullable_fields("verdict", old_row=ORDER_LINES.row_type),
            _REVISION,
        ),
    ),
    _output_table(
        "refused_line_changes", (*ORDER_LINE_CHANGES.fields, Field("verdict"))
    ),
    _output_table(
        "correction_outcomes", (*MOVEMENT_CORRECTIONS.fields, *_ERROR_FIELDS)
    ),
    _output_table(
        "refused_corrections", (*MOVEMENT_CORRECTIONS.fields, *_ERROR_FIELDS)
    ),
    # Staged rows that cannot be merged, each with its first validation error.
    _output_table(
        "staging_errors",
        (*STAGED_DELIVERIES.fields, *_nullable_fields("err_code", "err_column")),
        partitioning=STAGED_DELIVERIES.partitioning,
    ),
    # Delivery history rows inserted or updated by each merge.
    _output_table(
        "merged_deliveries",
        (*DELIVERIES.fields, *_nullable_fields("action", "batch_id")),
    ),
    # Lineage: the source file and line of each streamed delivery's values.
    _output_table(
        "delivery_origins",
        (
            *_nullable_fields("supplier_id", "po_number", delivery_date="date"),
            *_FILE_POSITION_FIELDS,
        ),
        key=tuple(DELIVERY_KEY),
        partitioning=DELIVERIES.partitioning,
    ),
    # Results and quarantined records from the latest run of each file ingestion job.
    _output_table(
        "product_summary",
        (
            *_nullable_fields(
                "category", created_date="date", total_weight="decimal(20,3)"
            ),
            *_nullable_fields(avg_unit_cost=COST, total_products="bigint"),
        ),
    ),
    _output_table(
        "stock_reconciliation",
        (
            *_FILE_POSITION_FIELDS,
            *_nullable_fields(*INVENTORY.columns, variance="bigint"),
            *_nullable_fields("reorder_flag", "overstock_flag", "route", "raw_line"),
        ),
    ),
    _output_table("load_verdicts", _LOAD_RESULT_FIELDS),
    _output_table("load_quarantine", _LOAD_RESULT_FIELDS),
    _output_table(
        "merge_verdicts", (*_LOAD_RESULT_FIELDS, Field("changed_columns", "int"))
    ),
    _output_table("merge_quarantine", _LOAD_RESULT_FIELDS),
    _output_table(
        "order_quarantine",
        (*_FILE_POSITION_FIELDS, *_nullable_fields("verdict", "raw_line")),
    ),
    # Reports from the latest product rename and deletion runs.
    _output_table(
        "product_renames",
        (
            *_nullable_fields("old_id", "new_id", "status"),
            *_nullable_fields(
                inventory_rows="bigint", transaction_rows="bigint", line_rows="bigint"
            ),
        ),
    ),
    _output_table(
        "product_deletions",
        _nullable_fields(
            "table_name",
            rows_before="bigint",
            rows_deleted="bigint",
            rows_after="bigint",
        ),
    ),
    # Reporting tables: the rows of the latest extracts, and two summaries.
    _output_table(
        "stock_status",
        (
            *_nullable_fields(
                "inventory_id", "location_name", "category", "product_name"
            ),
            *_nullable_fields(
                current_stock="bigint", reorder_level="bigint", max_stock_level="bigint"
            ),
            *_nullable_fields(last_movement=TIMESTAMP, category_stock="bigint"),
        ),
    ),
    _output_table(
        "production_output",
        (
            *_nullable_fields("location_id", output_date="date"),
            *_nullable_fields(
                good_receipts="bigint", rejected_receipts="bigint", units="bigint"
            ),
            *_nullable_fields(
                output_value="decimal(38,2)",
                month_units="bigint",
                capacity_share="double",
            ),
        ),
    ),
    _output_table(
        "weekly_issues",
        _nullable_fields("product_id", week_start="date", units="bigint"),
    ),
    _output_table(
        "order_sketches",
        _nullable_fields("country", "month", deliveries="bigint", orders="binary"),
    ),
    # Streaming output tables, and the movements already processed for two of them.
    _output_table(
        "live_stock_movements", _PROCESSED_MOVEMENT_FIELDS, partitioning=BY_MONTH
    ),
    _output_table(
        "plant_activity_movements", _PROCESSED_MOVEMENT_FIELDS, partitioning=BY_MONTH
    ),
    _output_table(
        "live_stock",
        (
            *_nullable_fields(
                *PRODUCT_LOCATION_KEY,
                movements="bigint",
                live_stock="bigint",
                last_transaction=TIMESTAMP,
            ),
            *_nullable_fields("status", net_units="bigint"),
        ),
        key=tuple(PRODUCT_LOCATION_KEY),
    ),
    _output_table(
        "plant_activity",
        (
            *_nullable_fields(
                "location_id", hour_start=TIMESTAMP, transactions="bigint"
            ),
            *_nullable_fields(units_in="bigint", units_out="bigint"),
        ),
        key=("location_id", "hour_start"),
        partitioning=_monthly_partitioning("hour_start"),
    ),
    _output_table(
        "supplier_tracking",
        (
            *_nullable_fields(
                "supplier_id",
                window_start="date",
                deliveries="bigint",
                on_time="bigint",
            ),
            *_nullable_fields(
                qty_delivered="bigint", qty_rejected="bigint", avg_rating="double"
            ),
        ),
        key=("supplier_id", "window_start"),
        partitioning=_monthly_partitioning("window_start"),
    ),
    _output_table(
        "transfer_legs",
        (
            *_nullable_fields("transaction_id", "product_id", "reference_no"),
            *_nullable_fields(quantity="bigint", transaction_date=TIMESTAMP),
        ),
        partitioning=BY_MONTH,
    ),
    _output_table(
        "transfer_leg_matches",
        (
            *_nullable_fields(
                "out_id", "in_id", transit_seconds="bigint", missing_units="bigint"
            ),
            Field("sent_at", TIMESTAMP),
        ),
        key=("out_id",),
        partitioning=_monthly_partitioning("sent_at"),
    ),
)

# Tables whose constraints and foreign keys are covered by the integrity checks.
VALIDATED_TABLES = (
    PRODUCTS,
    LOCATIONS,
    SUPPLIERS,
    INVENTORY,
    PURCHASE_ORDERS,
    ORDER_LINES,
    DELIVERIES,
    RND_PROJECTS,
    RND_ALLOCATION,
    TRANSACTIONS,
    TRANSFER_REQUESTS,
    STOCK_TRANSFERS,
    AUDIT_TRAIL,
    REORDER_ALERTS,
)

TABLES = {
    table.name: table
    for table in (
        *VALIDATED_TABLES,
        LOCATION_COSTS,
        INVENTORY_CHANGES,
        ORDER_LINE_CHANGES,
        MOVEMENT_CORRECTIONS,
        INBOUND_LINES,
        STAGED_DELIVERIES,
        ERROR_LOG,
        *_JOB_TABLES,
    )
}
