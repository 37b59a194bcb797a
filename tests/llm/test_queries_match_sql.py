import pytest

from stockwright.llm import queries, queries_sql
from tests.comparison import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries_sql.EXACT_CONTAMINATION,
    queries.repeated_passage_removal: queries_sql.REPEATED_PASSAGE_REMOVAL,
    queries.archive_round_trip: queries_sql.ARCHIVE_ROUND_TRIP,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dir, query):
    data_dir = sample_dir.with_name("sf0.001")
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert_same_rows(query(spark, data_dir).select(expected.column_names), expected)
