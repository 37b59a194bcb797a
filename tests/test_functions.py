"""Boundary tests for the column functions. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, substring_index

from stockwright.functions import dates, identifiers, parsing, scoring
from stockwright.functions.stock import format_audit_image, build_stock_struct
from tests.rows import NOON, collect_by_key


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases):
        input_df = spark.createDataFrame(pa.table({"input": list(cases)}))
        assert (
            collect_by_key(
                input_df.withColumn("out", column_fn(col("input"))), "input", "out"
            )
            == cases
        )

    return assert_cases


def test_quantities_are_rounded_half_up_and_limited_to_ten_digits(check):
    valid_cases = {"12": 12, " +12 ": 12, "12.5": 13, "-2.5": -3, "-0.4": 0}
    valid_cases |= {"9999999999.4": 10**10 - 1, "0" * 60 + "7": 7, "1." + "4" * 60: 1}
    invalid_inputs = [
        "9999999999.5",
        "9" * 3000,
        "",
        "5.",
        ".5",
        "1e3",
        "1,000",
        "5\n",
        "\t5",
        "٣",
    ]
    check(
        lambda text: parsing.parse_number(text, "bigint"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_ratings_must_fit_decimal_precision_after_rounding(check):
    cases = {
        "4.45": Decimal("4.5"),
        "9.94": Decimal("9.9"),
        "9.95": None,
        "-9.95": None,
    }
    check(lambda text: parsing.parse_number(text, "decimal(2,1)"), cases)


def test_int32_parsing_rejects_decimals_and_overflow(check):
    cases = {" -7 ": -7, "-2147483648": -(2**31), "2147483648": None, "3.0": None}
    check(parsing.read_int32, cases)


@pytest.mark.parametrize(
    ("spelling", "leap_day", "unreadable"),
    [
        (
            parsing.ISO_DATE,
            "2024-02-29",
            ["2025-02-30", "2025-2-3", "2025-02-03\n", "0000-01-01"],
        ),
        (
            parsing.DAY_FIRST_DATE,
            "29-02-2024",
            ["29-02-2025", "2024-02-29", "1-02-2024"],
        ),
        (
            parsing.US_DATE,
            "2/29/2024",
            ["29/2/2024", "2/29/24", " 2/29/2024", "2024-02-29"],
        ),
        (parsing.US_DATE, "02/29/2024", ["bad-date"]),
    ],
)
def test_dates_must_be_valid_and_match_format_exactly(
    check, spelling, leap_day, unreadable
):
    cases = {leap_day: date(2024, 2, 29)} | dict.fromkeys(unreadable)
    check(lambda text: parsing.parse_date(text, spelling), cases)


def test_iso_format_check_ignores_calendar_validity(check):
    check(parsing.has_iso_shape, {"2025-02-30": True, "bad-date": False, None: False})


def test_booking_months_support_three_formats(check):
    cases = {
        "06/2025": "2025-06",
        "2025-06": "2025-06",
        "Jun-25": "2025-06",
        "Dec-99": "2099-12",
    }
    check(
        dates.booking_month,
        cases | dict.fromkeys(["JUN-25", "13/2025", "6/2025", "2025-06 "]),
    )
    check(dates.named_month, {"2025-06": "Jun-25", "2024-12": "Dec-24", None: None})


def test_ids_are_padded_but_never_truncated(check):
    check(
        identifiers.TRANSFER_ID.render,
        {7: "TRAN-007", 999: "TRAN-999", 1000: "TRAN-1000"},
    )


def test_trailing_number_extracts_at_most_18_digits(check):
    check(
        identifiers.trailing_number, {"A1-007": 7, "7x": None, "5" + "0" * 17 + "3": 3}
    )


def test_scores_outside_tier_ranges_default_to_poor(check):
    tiers = {
        "100.00": "Excellent",
        "90.00": "Excellent",
        "89.00": "Good",
        "75.00": "Good",
    }
    tiers |= {"74.00": "Average", "60.00": "Average"}
    tiers |= dict.fromkeys(["100.01", "89.50", "74.50", "59.99"], "Poor")
    cases = {Decimal(score): tier for score, tier in tiers.items()} | {None: "Poor"}
    check(lambda score: substring_index(scoring.classify_tier(score), " ", 1), cases)


def test_ratings_just_below_five_have_no_band(check):
    bands = {
        "2.9": None,
        "3.0": "3 - 3.5",
        "3.5": "3.5 - 4",
        "4.4": "4 - 4.5",
        "4.5": None,
    }
    bands |= {"4.9": None, "5.0": "5", "5.1": None}
    check(
        scoring.rating_band, {Decimal(rating): band for rating, band in bands.items()}
    )


def test_audit_image_formats_nulls_as_empty_strings_and_costs_without_padding(table):
    costs = {
        "10.00": "10",
        "12.50": "12.5",
        "0.50": ".5",
        "-0.50": "-.5",
        "0.00": "0",
        None: "",
    }
    rows = [
        {"current_stock": 100, "last_movement": NOON, "unit_cost": cost}
        for cost in costs
    ]
    stock_df = table("inventory_master", rows).withColumn(
        "image", format_audit_image(build_stock_struct())
    )
    assert list(collect_by_key(stock_df, "inventory_id", "image").values()) == [
        "Product ID=P1, Location ID=L1, Current Stock=100, Reorder Level=, Max Stock Level=, "
        f"Safety Stock=, Last Movement=2025-08-31, Unit Cost={formatted_cost}"
        for formatted_cost in costs.values()
    ]
