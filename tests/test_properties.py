"""Property-based tests comparing Spark with exact Python arithmetic, using many values per query."""

import math
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from statistics import mean

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as some
from pyspark.sql.functions import col

from stockwright.functions import parsing
from stockwright.operators.suppliers import supplier_ratings, compute_supplier_scores
from tests.rows import TODAY, collect_by_key, to_arrow

few_large_examples = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def many(strategy):
    return some.lists(strategy, min_size=100, max_size=150)


def round_half_up(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(
        math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    )
    return magnitude if value >= 0 else -magnitude


def parse_texts(spark, texts, parser):
    df = spark.createDataFrame(pa.table({"text": list(texts)}))
    return collect_by_key(df.withColumn("value", parser(col("text"))), "text", "value")


@few_large_examples
@given(many(some.from_regex(r" ?[+-]?[0-9]{1,10}(\.[0459]{1,6})? ?", fullmatch=True)))
def test_parse_number_rounds_half_up_and_returns_null_on_overflow(spark, texts):
    rounded = {text: round_half_up(Fraction(text), 2) for text in texts}
    expected = {
        text: value if abs(value) < 10**8 else None for text, value in rounded.items()
    }
    actual = parse_texts(
        spark, expected, lambda text: parsing.parse_number(text, "decimal(10,2)")
    )
    assert actual == expected


@few_large_examples
@given(
    many(
        some.tuples(some.integers(0, 9999), some.integers(0, 13), some.integers(27, 32))
    )
)
def test_parse_date_accepts_only_valid_calendar_dates(spark, date_parts):
    def date_or_none(year, month, day):
        try:
            return date(year, month, day)
        except ValueError:
            return None

    expected = {
        f"{month}/{day}/{year:04d}": date_or_none(year, month, day)
        for year, month, day in date_parts
    }
    actual = parse_texts(
        spark, expected, lambda text: parsing.parse_date(text, parsing.US_DATE)
    )
    assert actual == expected


deliveries = some.fixed_dictionaries(
    {
        "supplier_id": some.integers(1, 30).map("S{}".format),
        "quality_rating": some.decimals(1, 5, places=1),
        "promised_date": some.integers(-1, 7).map(lambda days: TODAY - timedelta(days)),
        "qty_delivered": some.sampled_from([3, 7, 9, 16, 400]),
        "qty_rejected": some.integers(0, 12),
    }
)


@few_large_examples
@given(many(deliveries))
def test_scores_and_ratings_match_exact_arithmetic(spark, rows):
    scores = defaultdict(list)
    ratings = defaultdict(list)
    for row in rows:
        quality = Fraction(row["quality_rating"])
        days_late = (TODAY - row["promised_date"]).days
        acceptance_rate = 1 - Fraction(row["qty_rejected"], row["qty_delivered"])
        timeliness = (
            30
            if days_late <= 0
            else 24 if days_late <= 2 else 15 if days_late <= 5 else 0
        )
        scores[row["supplier_id"]].append(
            8 * quality + timeliness + 30 * acceptance_rate
        )
        ratings[row["supplier_id"]].append(
            (5 * quality + 3 * (days_late <= 0) + 2 * acceptance_rate) / 10
        )

    history = spark.createDataFrame(to_arrow("supplier_performance", rows))
    suppliers = spark.createDataFrame(to_arrow("suppliers", [{}] * 30))
    for result, column, values_by_supplier in (
        (compute_supplier_scores(history, suppliers), "avg_score", scores),
        (supplier_ratings(history, "Aug-25"), "month_rating", ratings),
    ):
        expected = {
            supplier: round_half_up(mean(values), 2)
            for supplier, values in values_by_supplier.items()
        }
        assert collect_by_key(result, "supplier_id", column) == expected
