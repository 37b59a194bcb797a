"""Validate supplier delivery files, stage them as text and merge them into the delivery history."""

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    struct,
    when,
)

from stockwright.functions.amounts import or_zero
from stockwright.functions.dates import timestamp_literal, format_month
from stockwright.functions.identifiers import PERFORMANCE_ID
from stockwright.functions.logic import all_not_null, first_match, null_as_false
from stockwright.functions.parsing import (
    has_iso_shape,
    parse_date,
    parse_number,
    trim_to_null,
)
from stockwright.operators.keyed import flag_key_exists, last_per_key, union_all
from stockwright.operators.logs import get_max_id_number
from stockwright.operators.ordering import SortedRows, range_partition_and_sort
from stockwright.schemas import (
    DELIVERIES,
    DELIVERY_KEY,
    DELIVERY_TEXT_COLUMNS,
    RATING,
    STAGED_DELIVERIES,
)
from stockwright.sources.inbound import FILE_ORDER

# Maximum length of each staging column, in characters.
STAGING_WIDTHS = dict.fromkeys(DELIVERY_TEXT_COLUMNS, 20) | {"performance_month": 10}

# A delivery's non-key columns, which a correction overwrites.
MEASURES = [
    "promised_date",
    "quality_rating",
    "qty_delivered",
    "qty_rejected",
    "performance_month",
]

# Sort order for deduplicating the staged versions of a delivery; the last one is kept.
STAGING_ORDER = ["batch_id", "performance_id", *MEASURES]

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"

_DATES = ("delivery_date", "promised_date")
_QUANTITIES = ("qty_delivered", "qty_rejected")


@dataclass(frozen=True)
class ValidationFailure:
    """The reason a record is rejected, with fields matching the error log columns."""

    err_stage: str
    err_code: str
    err_column: str | None
    err_message: str

    def column(self) -> Column:
        """Return the failure as a struct literal."""
        fields = asdict(self)
        schema_ddl = ", ".join(f"{name}: string" for name in fields)
        return struct(*map(lit, fields.values())).cast(f"struct<{schema_ddl}>")


def scan_delivery_records(records: DataFrame) -> DataFrame:
    """Return the nine text fields of well-formed records and the ``raw_line`` of malformed ones."""
    well_formed = col("well_formed")
    return records.select(
        *FILE_ORDER,
        well_formed,
        *(when(well_formed, col(name)).alias(name) for name in DELIVERY_TEXT_COLUMNS),
        when(~well_formed, col("raw_line")).alias("raw_line"),
    )


def with_typed_delivery(raw_records: DataFrame) -> DataFrame:
    """Add parsed dates and numbers to staged rows or file records; unparseable values are null.

    The month is derived from the delivery date, because the one that suppliers send is unreliable.
    """
    typed_columns = {name: parse_date(col(f"{name}_txt")) for name in _DATES}
    typed_columns["quality_rating"] = parse_number(col("quality_rating_txt"), RATING)
    typed_columns |= {
        name: parse_number(col(f"{name}_txt"), "bigint") for name in _QUANTITIES
    }
    month = format_month(col("delivery_date"))
    return raw_records.withColumns(typed_columns).withColumn("performance_month", month)


def validate_delivery_records(
    records: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Parse file records and add their first failure (``fault``) and a ``stageable`` flag.

    ``fault`` is null for a record that can be merged. Staging is more lenient: it accepts any
    record that fits the layout and column widths, references a known order and supplier, and has
    dates of the right length. The original month value is preserved as ``month_txt``.
    """
    staging_checks = [
        (
            ~col("fits_layout"),
            ValidationFailure("read", "BAD_LAYOUT", None, "Not nine fields"),
        ),
        *(
            (
                length(name) > width,
                ValidationFailure("read", "TOO_LONG", name, f"Over {width} characters"),
            )
            for name, width in STAGING_WIDTHS.items()
        ),
        *_foreign_key_checks(),
    ]
    checked = _with_lookups(records, orders, suppliers).withColumns(
        {"fault": _first_failure(staging_checks), "month_txt": col("performance_month")}
    )
    has_valid_date_lengths = (length("delivery_date_txt") == 10) & (
        length("promised_date_txt") == 10
    )
    return with_typed_delivery(checked).withColumns(
        {
            "stageable": col("fault").isNull() & null_as_false(has_valid_date_lengths),
            "fault": coalesce("fault", _first_failure(_value_checks())),
        }
    )


def validate_staged_rows(
    staged: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Parse staged rows and add their first failure (``fault``), null if the row can be merged."""
    batch_check = col("batch_id").isNull(), ValidationFailure(
        "merge", "NO_BATCH", "batch_id", "In no batch"
    )
    raw_line = array_join(array("batch_id", *DELIVERY_TEXT_COLUMNS), ",", "")
    enriched = _with_lookups(staged, orders, suppliers).withColumn("raw_line", raw_line)
    failure = _first_failure([batch_check, *_foreign_key_checks(), *_value_checks()])
    return with_typed_delivery(enriched).withColumn("fault", failure)


def staging_errors(
    staged: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return invalid staged rows unchanged, with an ``err_code`` and a staging ``err_column``."""
    with_original = staged.withColumn("staged", struct("*"))
    typed = with_typed_delivery(_with_lookups(with_original, orders, suppliers))
    validated = typed.withColumn(
        "fault", _first_failure([*_foreign_key_checks(), *_value_checks()])
    )
    error_column = col("fault.err_column")
    staging_column = when(
        error_column.isin(DELIVERY_TEXT_COLUMNS), error_column
    ).otherwise(concat(error_column, lit("_txt")))
    return validated.filter(all_not_null("fault")).select(
        "staged.*", "fault.err_code", staging_column.alias("err_column")
    )


def _with_lookups(
    rows: DataFrame, orders: DataFrame, suppliers: DataFrame
) -> DataFrame:
    with_order = flag_key_exists(rows, orders, "po_number", "known_order")
    return flag_key_exists(with_order, suppliers, "supplier_id", "known_supplier")


def _foreign_key_checks() -> list[tuple[Column, ValidationFailure]]:
    """Return checks that the order and supplier exist.

    The supplier need not match the order's, because other suppliers also deliver against an order.
    """
    unknown_order = ValidationFailure(
        "lookup", "UNKNOWN_PO", "po_number", "No such purchase order"
    )
    unknown_supplier = ValidationFailure(
        "lookup", "UNKNOWN_SUPPLIER", "supplier_id", "No such supplier"
    )
    return [
        (~col("known_order"), unknown_order),
        (~col("known_supplier"), unknown_supplier),
    ]


def _value_checks() -> list[tuple[Column, ValidationFailure]]:
    def check_date(name: str) -> tuple[Column, ValidationFailure]:
        return col(name).isNull(), ValidationFailure(
            "convert", "BAD_DATE", name, "Not a yyyy-MM-dd date"
        )

    def check_number(
        name: str, in_range: Column, message: str
    ) -> tuple[Column, ValidationFailure]:
        is_invalid = all_not_null(f"{name}_txt") & ~null_as_false(in_range)
        return is_invalid, ValidationFailure("convert", "BAD_NUMBER", name, message)

    return [
        *map(check_date, _DATES),
        check_number(
            "quality_rating", col("quality_rating").between(1, 5), "Not from 1 to 5"
        ),
        *(
            check_number(name, col(name) >= 0, "Not from 0 to 9999999999")
            for name in _QUANTITIES
        ),
    ]


def _first_failure(checks: list[tuple[Column, ValidationFailure]]) -> Column:
    return first_match((is_invalid, failure.column()) for is_invalid, failure in checks)


def build_staging_rows(validated: DataFrame, batch_id: str, at: datetime) -> DataFrame:
    """Build one staging batch from the stageable records, preserving their raw text values."""
    return validated.filter("stageable").select(
        lit(batch_id).alias("batch_id"),
        *DELIVERY_TEXT_COLUMNS[:-1],
        col("month_txt").alias("performance_month"),
        timestamp_literal(at).alias("load_ts"),
    )


def drop_malformed_dates(staged: DataFrame) -> DataFrame:
    """Keep staged rows where both dates match the ``yyyy-MM-dd`` pattern, valid or not."""
    delivery_is_iso, promised_is_iso = (
        has_iso_shape(col(f"{name}_txt")) for name in _DATES
    )
    return staged.filter(delivery_is_iso & promised_is_iso)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the rejected file records in the error log schema."""
    source_columns = col("file_name").alias("src_file"), "line_no"
    rejected = validated.filter(all_not_null("fault"))
    return rejected.select(
        *source_columns, "fault.*", "raw_line", lit(1).alias("occurrences")
    )


def get_rejected_staged_rows(validated: DataFrame) -> DataFrame:
    """Return the rejected staged rows in the error log schema, counting duplicates in one entry."""
    source_columns = {
        "src_file": lit(STAGED_DELIVERIES.name),
        "line_no": lit(None).cast("bigint"),
    }
    rejected = validated.filter(all_not_null("fault")).select("fault.*", "raw_line")
    error_counts = rejected.groupBy(*rejected.columns).agg(
        count("*").alias("occurrences")
    )
    return error_counts.withColumns(source_columns)


def get_latest_valid_versions(validated: DataFrame, order: list[str]) -> DataFrame:
    """Return the latest valid version of each delivery according to ``order``."""
    columns = dict.fromkeys([*DELIVERY_KEY, *MEASURES, *order])
    return last_per_key(
        validated.filter(col("fault").isNull()).select(*columns), DELIVERY_KEY, order
    )


def compute_file_control_totals(validated: DataFrame) -> DataFrame:
    """Count the total, rejected, superseded and merged records in each file."""
    counts = validated.groupBy("file_name").agg(
        count("*").alias("records"), count("fault").alias("refused")
    )
    merged_per_file = (
        get_latest_valid_versions(validated, FILE_ORDER).groupBy("file_name").count()
    )
    merged_count = or_zero("count")
    return counts.join(merged_per_file, "file_name", "left").select(
        *counts.columns,
        (col("records") - col("refused") - merged_count).alias("superseded"),
        merged_count.alias("merged"),
    )


def drop_superseded(latest_versions: DataFrame, lineage: DataFrame) -> DataFrame:
    """Drop versions whose delivery was already merged from a later position in file order."""
    merged_from = lineage.select(
        *DELIVERY_KEY, struct(*FILE_ORDER).alias("merged_from")
    )
    is_superseded = null_as_false(col("merged_from") > struct(*FILE_ORDER))
    return (
        latest_versions.join(merged_from, DELIVERY_KEY, "left")
        .filter(~is_superseded)
        .drop("merged_from")
    )


def delivery_upserts(
    history: DataFrame, latest_versions: DataFrame, after: int
) -> tuple[DataFrame, int]:
    """Build the rows to upsert into the delivery history, each with its ``action``.

    A version overwrites every existing row with the same key, even with nulls. Unmatched versions
    are inserted with sequential ids starting at ``after + 1``, since supplier-provided ids may be
    blank or already in use. The last id number in use is also returned.
    """
    latest_versions = latest_versions.select(*DELIVERY_KEY, *MEASURES)
    existing = history.select("performance_id", *DELIVERY_KEY)
    new_deliveries = latest_versions.join(
        existing.select(*DELIVERY_KEY).distinct(), DELIVERY_KEY, "left_anti"
    )
    sorted_deliveries = range_partition_and_sort(new_deliveries, DELIVERY_KEY)
    inserts = _with_new_ids(sorted_deliveries, after)
    rows_by_action = {
        UPDATED: existing.join(latest_versions, DELIVERY_KEY),
        INSERTED: inserts,
    }
    upserts = union_all(
        rows.select(*DELIVERIES.columns, lit(action).alias("action"))
        for action, rows in rows_by_action.items()
    )
    return upserts, after + sorted_deliveries.count


def build_merge_report(history: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return the merged history with each row's ``action``, and its id as ``stored_id`` unless new.

    A row that was inserted and later updated is reported as inserted.
    """
    was_inserted = bool_or(col("action") == INSERTED)
    actions = upserts.groupBy("performance_id").agg(was_inserted.alias("inserted"))
    inserted = col("inserted")
    return history.join(actions, "performance_id", "left").select(
        when(~null_as_false(inserted), col("performance_id")).alias("stored_id"),
        *DELIVERY_KEY,
        *MEASURES,
        first_match([(inserted, INSERTED), (~inserted, UPDATED)], KEPT).alias("action"),
    )


def assign_performance_ids(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Assign gapless ids to staged deliveries without one, after the highest id in either table."""
    key_columns = ["supplier_id", "po_number", "delivery_date_txt"]
    rows_without_id = staged.filter(
        trim_to_null(col("performance_id")).isNull() & all_not_null(*key_columns)
    )
    existing_ids = union_all(
        table.select("performance_id") for table in (staged, history)
    )
    max_id_number = get_max_id_number(existing_ids, "performance_id")
    return _with_new_ids(
        range_partition_and_sort(
            rows_without_id.select(*key_columns).distinct(), key_columns
        ),
        max_id_number,
    )


def _with_new_ids(rows: SortedRows, after: int) -> DataFrame:
    numbered = rows.numbered("performance_id", after)
    return numbered.withColumn(
        "performance_id", PERFORMANCE_ID.render(col("performance_id"))
    )
