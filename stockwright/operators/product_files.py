"""Cleanse, validate and summarise the product files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stockwright.functions.amounts import precise_mean
from stockwright.functions.logic import (
    all_not_null,
    first_match,
    null_as_false,
    translate,
)
from stockwright.functions.parsing import parse_date, parse_number, trim_to_null
from stockwright.schemas import COST, PRODUCTS
from stockwright.sources.inbound import FILE_ORDER

# Error codes and reasons for rejected product records.
UNKNOWN_ERROR = 0
MISSING_ID = 1
NEGATIVE_COST = 2
INVALID_WEIGHT = 3
INVALID_GRADE = 4
REJECT_REASONS = {
    UNKNOWN_ERROR: "Unknown Error",
    MISSING_ID: "Missing Product ID",
    NEGATIVE_COST: "Negative Unit Cost",
    INVALID_WEIGHT: "Invalid or Missing Weight",
    INVALID_GRADE: "Invalid Automotive Grade",
}


def validate_product_records(records: DataFrame) -> DataFrame:
    """Trim and cast product records, and add an ``error_code`` that is null for valid records."""
    cleansed = records.withColumns(
        {
            "product_id": trim_to_null(col("product_id")),
            "category": trim_to_null(col("category")),
            "unit_cost": parse_number(col("unit_cost"), COST),
            "weight_kg": parse_number(col("weight_kg"), "decimal(10,3)"),
            "created_date": parse_date(col("created_date")),
            "last_updated_date": parse_date(col("last_updated_date")),
        }
    )
    error_code = first_match(
        [
            (~col("well_formed"), UNKNOWN_ERROR),
            (~all_not_null("product_id"), MISSING_ID),
            (col("unit_cost") < 0, NEGATIVE_COST),
            (~null_as_false(col("weight_kg") > 0), INVALID_WEIGHT),
            (~null_as_false(col("automotive_grade").isin("Y", "N")), INVALID_GRADE),
            (~all_not_null("unit_cost", "created_date"), UNKNOWN_ERROR),
        ]
    )
    return cleansed.withColumn("error_code", error_code)


def get_rejected_products(validated: DataFrame) -> DataFrame:
    """Return the invalid records with their error code, reason and raw line."""
    error_code = col("error_code")
    reason = translate(error_code, REJECT_REASONS).alias("error_reason")
    return validated.filter(error_code.isNotNull()).select(
        *FILE_ORDER, error_code, reason, "raw_line"
    )


def get_valid_products(validated: DataFrame) -> DataFrame:
    """Return the valid, cleansed records with their source file and line number."""
    return validated.filter(col("error_code").isNull()).select(
        *FILE_ORDER, *PRODUCTS.columns
    )


def product_summary(validated: DataFrame) -> DataFrame:
    """Return total weight, mean cost and count of valid records per category and creation date."""
    return (
        get_valid_products(validated)
        .groupBy("category", "created_date")
        .agg(
            F.sum("weight_kg").alias("total_weight"),
            F.round(precise_mean(col("unit_cost")), 2)
            .cast(COST)
            .alias("avg_unit_cost"),
            count("*").alias("total_products"),
        )
    )
