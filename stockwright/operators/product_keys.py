"""Rename and delete products, cascading the changes to dependent rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    translate,
    when,
)

from stockwright.functions.amounts import or_zero, total
from stockwright.functions.stock import build_stock_struct
from stockwright.operators.keyed import flag_key_exists, rebalance, union_all
from stockwright.schemas import STOCK_ROW

RENAMED, REFUSED = "renamed", "refused"


def propose_slash_repairs(products: DataFrame) -> DataFrame:
    """Return ``old_id`` and ``new_id`` for ids in which the letter I was mistyped as a slash."""
    product_id = col("product_id")
    return products.filter(product_id.contains("/")).select(
        product_id.alias("old_id"), translate(product_id, "/", "I").alias("new_id")
    )


def validate_renames(proposals: DataFrame, products: DataFrame) -> DataFrame:
    """Add a ``status`` to proposed renames, rejecting any that would make ids ambiguous.

    A rename is rejected if its new id is null or already exists, or if another proposal has the
    same old id or the same new id.
    """
    proposals = proposals.select("old_id", "new_id").distinct()
    existing_ids = products.select(col("product_id").alias("new_id"))
    flagged = flag_key_exists(proposals, existing_ids, "new_id", "taken")
    for column in ("old_id", "new_id"):
        id_counts = proposals.groupBy(column).agg(count("*").alias(f"{column}_uses"))
        flagged = flagged.join(rebalance(id_counts), column, "left")
    is_valid = ~col("taken") & (col("old_id_uses") == 1) & (col("new_id_uses") == 1)
    status = when(is_valid, RENAMED).otherwise(REFUSED)
    return flagged.select("old_id", "new_id", status.alias("status"))


def accepted_renames(validated: DataFrame) -> DataFrame:
    """Return the accepted renames as ``product_id`` and ``new_id``."""
    accepted = validated.filter(col("status") == RENAMED)
    return accepted.select(col("old_id").alias("product_id"), "new_id")


def apply_renames(rows: DataFrame, renames: DataFrame) -> DataFrame:
    """Apply the renames to a table's ``product_id``, and to ``old_row.product_id`` if present."""
    joined = rows.join(renames, "product_id", "left")
    renamed = joined.withColumn("product_id", coalesce("new_id", "product_id"))
    if "old_row" in rows.columns:
        old_row = col("old_row")
        renamed = renamed.join(
            renames.toDF("from_id", "to_id"),
            old_row["product_id"] == col("from_id"),
            "left",
        ).withColumn(
            "old_row",
            old_row.withField("product_id", coalesce("to_id", old_row["product_id"])),
        )
    return renamed.select(*rows.columns)


def build_rename_edits(inventory: DataFrame, renames: DataFrame) -> DataFrame:
    """Build the inventory edits that record product renames in the audit trail."""
    return inventory.join(renames, "product_id").select(
        "inventory_id",
        build_stock_struct().alias("old_row"),
        build_stock_struct(product_id=col("new_id")).alias("new_row"),
    )


def count_rows_per_product(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows per product id, in a column named after the table."""
    ids = union_all(
        df.select("product_id", lit(name).alias("table")) for name, df in tables.items()
    )
    counts = (count_if(col("table") == name).alias(name) for name in tables)
    return ids.groupBy("product_id").agg(*counts)


def summarize_reference_counts(reference_counts: DataFrame) -> dict[str, Row]:
    """Summarise the output of ``count_rows_per_product`` by table.

    ``rows`` is the total row count, and ``resolved`` counts rows that match exactly one product.
    """
    counts = (
        struct(
            total(name).alias("rows"),
            total(when(col("products") == 1, col(name))).alias("resolved"),
        ).alias(name)
        for name in reference_counts.drop("product_id").columns
    )
    return reference_counts.agg(*counts).first().asDict()


def with_rewritten_counts(
    validated: DataFrame, reference_counts: DataFrame
) -> DataFrame:
    """Add each rename's affected inventory, transaction and order line counts (0 if rejected)."""
    table_by_column = {
        "inventory_rows": "inventory_master",
        "transaction_rows": "inventory_transactions",
        "line_rows": "po_line_items",
    }
    is_renamed = col("status") == RENAMED
    return validated.join(
        reference_counts.withColumnRenamed("product_id", "old_id"), "old_id", "left"
    ).select(
        *validated.columns,
        *(
            or_zero(when(is_renamed, col(table))).alias(name)
            for name, table in table_by_column.items()
        ),
    )


def get_inactive_product_ids(products: DataFrame) -> DataFrame:
    """Return the ids of products marked inactive."""
    return products.filter(col("active_status") == "N").select("product_id")


def exclude_products(rows: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Filter out rows that belong to the given products."""
    return rows.join(product_ids, "product_id", "left_anti").select(*rows.columns)


def build_deletion_edits(inventory: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Build the inventory edits that record product deletions in the audit trail."""
    return inventory.join(product_ids, "product_id", "left_semi").select(
        "inventory_id",
        build_stock_struct().alias("old_row"),
        lit(None).cast(STOCK_ROW).alias("new_row"),
    )


def count_deleted_rows(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's row count before and after a deletion, and the number of rows deleted."""
    counts = union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias(column))
        for column, tables in (("rows_before", before), ("rows_after", after))
        for name, df in tables.items()
    )
    rows_before = F.sum("rows_before")
    rows_after = F.sum("rows_after")
    return counts.groupBy("table_name").agg(
        rows_before.alias("rows_before"),
        (rows_before - rows_after).alias("rows_deleted"),
        rows_after.alias("rows_after"),
    )
