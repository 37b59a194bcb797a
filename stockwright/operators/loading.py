"""Parse and validate file records against the target table's schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from stockwright.functions.logic import any_of, all_not_null, first_match
from stockwright.functions.parsing import parse_value
from stockwright.operators.integrity import CHECK, iter_violation_conditions
from stockwright.operators.keyed import first_per_key, flag_key_exists, last_per_key
from stockwright.schemas import Table
from stockwright.sources.inbound import FILE_ORDER, FileLayout

LOADED = "LOADED"
INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"


def cast_records(records: DataFrame, layout: FileLayout) -> DataFrame:
    """Cast columns to their declared types and add a ``verdict``, which is null unless rejected."""
    fields = layout.table.fields
    parsed_columns = {
        field.name: parse_value(col(field.name), field.type, layout.date_spelling)
        for field in fields
        if field.type != "string"
    }
    parsed = records.withColumns(
        {f"{name}_txt": col(name) for name in parsed_columns}
    ).withColumns(parsed_columns)
    verdict = first_match(
        [
            (~col("fits_layout"), "BAD_LAYOUT"),
            (
                any_of(
                    all_not_null(f"{name}_txt") & ~all_not_null(name)
                    for name in parsed_columns
                ),
                "BAD_VALUE",
            ),
            (
                ~all_not_null(*(field.name for field in fields if field.required)),
                "MISSING_VALUE",
            ),
        ]
    )
    return parsed.select(
        *FILE_ORDER, "raw_line", *layout.table.columns, verdict.alias("verdict")
    )


def reject_failed_checks(records: DataFrame, table: Table) -> DataFrame:
    """Reject records that violate a CHECK constraint (a range or list of allowed values)."""
    failed = any_of(
        violated
        for _, rule, violated in iter_violation_conditions(table)
        if rule == CHECK
    )
    return records.withColumn(
        "verdict", coalesce("verdict", when(failed, "FAILED_CHECK"))
    )


def reject_rule_violations(records: DataFrame, table: Table) -> DataFrame:
    """Reject records that violate any NOT NULL, length or CHECK constraint."""
    failed = any_of(violated for _, _, violated in iter_violation_conditions(table))
    return records.withColumn(
        "verdict", coalesce("verdict", when(failed, "RULE_BROKEN"))
    )


def reject_orphans(
    records: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Reject records with a foreign key that has no match in the parent table."""
    for field in table.fields:
        if field.parent:
            verdict = coalesce("verdict", when(~col("known"), "UNKNOWN_PARENT"))
            flagged = flag_key_exists(
                records, parents[field.parent], field.name, "known"
            )
            records = flagged.withColumn("verdict", verdict).drop("known")
    return records


def get_first_valid_records(records: DataFrame, table: Table) -> DataFrame:
    """Return the first valid record for each key, in file order."""
    return first_per_key(_filter_valid(records, table), table.key, FILE_ORDER)


def get_last_valid_records(records: DataFrame, table: Table) -> DataFrame:
    """Return the last valid record for each key, in file order."""
    return last_per_key(_filter_valid(records, table), table.key, FILE_ORDER)


def _filter_valid(records: DataFrame, table: Table) -> DataFrame:
    return records.filter(col("verdict").isNull()).select(*FILE_ORDER, *table.columns)


def select_verdicts(records: DataFrame, layout: FileLayout) -> DataFrame:
    """Project the records' verdicts to the schema shared by all file layouts."""
    folder = lit(layout.folder)
    record_id = col(layout.columns[0])
    return records.select(
        folder.alias("folder"),
        *FILE_ORDER,
        record_id.alias("record_id"),
        "verdict",
        "raw_line",
    )


def mark_duplicates(verdicts: DataFrame) -> DataFrame:
    """Mark the first valid record per folder and id as loaded, and later valid ones as duplicates.

    ``raw_line`` is retained only for records that are not loaded.
    """
    first_records = (
        verdicts.filter(col("verdict").isNull())
        .groupBy("folder", "record_id")
        .agg(F.min(struct(*FILE_ORDER)).alias("place"))
        .select("folder", "place.*", lit(LOADED).alias("loaded"))
    )
    # Join on file position, which is unique, rather than on id, which many records may share.
    return verdicts.join(first_records, ["folder", *FILE_ORDER], "left").withColumns(
        {
            "verdict": coalesce("verdict", "loaded", lit("DUPLICATE_KEY")),
            "raw_line": when(col("loaded").isNull(), col("raw_line")),
        }
    )


def compare_with_stored(
    records: DataFrame, stored: DataFrame, table: Table
) -> DataFrame:
    """Add the upsert ``action`` and ``changed_columns`` count. Expects one record per key."""
    (key,) = table.key
    old_row = col("stored")
    num_changed = sum(
        (~col(name).eqNullSafe(old_row[name])).cast("int") for name in table.columns
    )
    action = first_match(
        [(old_row.isNull(), INSERTED), (num_changed == 0, UNCHANGED)], UPDATED
    )
    return (
        records.join(stored.select(key, struct("*").alias("stored")), key, "left")
        .withColumn("action", action)
        .withColumn("changed_columns", when(col("action") == UPDATED, num_changed))
        .drop("stored")
    )


def merge_verdicts(
    records: DataFrame, compared: DataFrame, layout: FileLayout
) -> DataFrame:
    """Return each record's upsert verdict, retaining ``raw_line`` only for rejected records."""
    actions = compared.select(*FILE_ORDER, "action", "changed_columns")
    return (
        select_verdicts(records, layout)
        .join(actions, FILE_ORDER, "left")
        .withColumns(
            {
                "raw_line": when(all_not_null("verdict"), col("raw_line")),
                "verdict": coalesce("verdict", "action", lit("SUPERSEDED")),
            }
        )
    )
