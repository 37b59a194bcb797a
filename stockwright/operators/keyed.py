"""Per-key operations that tolerate data skew.

These helpers reduce each key's rows map-side before the shuffle, keep a join eligible for skew
handling by adaptive query execution (AQE), or salt the key.
"""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from stockwright.functions.logic import all_of

LANE = "_lane"
# Salted joins use all cores, provided the rows per task stay within these bounds.
MIN_TASK_ROWS, MAX_TASK_ROWS = 100_000, 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_transactions(
    transactions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the transaction id and the given columns, dropping duplicate transactions.

    Duplicates are exact copies, so it is safe to drop them after the projection.
    """
    return transactions.select("transaction_id", *columns).distinct()


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order`` with nulls first."""
    return _one_per_key(rows, keys, max_by(struct(*rows.columns), struct(*order)))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order`` with nulls first."""
    return _one_per_key(rows, keys, min_by(struct(*rows.columns), struct(*order)))


def _one_per_key(rows: DataFrame, keys: Sequence[str], agg_expr: Column) -> DataFrame:
    aggregated = rows.groupBy(*keys).agg(agg_expr.alias("_row"))
    return aggregated.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based ``position``.

    Spark applies the limit within each task before the shuffle when ``count`` is below
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(col("position") <= count)


def flag_key_exists(
    rows: DataFrame, table: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether a row's ``key`` is a primary key in ``table``."""
    lookup = table.select(key, lit(True).alias(flag_column))
    return rows.join(lookup, key, "left").withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def rebalance(rows: DataFrame) -> DataFrame:
    """Rebalance partitions between an aggregation and a join on the same key.

    Spark would otherwise reuse the same partitions for both, and AQE only splits a skewed key when
    the join has its own shuffle.
    """
    return rows.hint("rebalance")


def salt_for_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Salt ``rows`` and a smaller ``table`` for a balanced join on ``keys`` and the salt ``LANE``.

    Deduplicating and joining the rows then share one shuffle. Spark cannot split a skewed key in
    such a join, so its rows are salted by a hash of their id, and the table's rows are replicated
    for each salt value. Key frequencies are counted in hash buckets, whose number scales with the
    task count.
    """
    total_rows = rows.count() + table.count()
    min_tasks, max_tasks = (
        total_rows // size + 1 for size in (MAX_TASK_ROWS, MIN_TASK_ROWS)
    )
    # Use at least two partitions, as Spark would reshuffle a single partition for the join.
    num_tasks = max(
        2, min_tasks, min(max_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    )
    num_buckets = 64 * num_tasks
    rows_per_salt = total_rows // (8 * num_tasks) + 1
    bucket = pmod(xxhash64(*keys), num_buckets).cast("int")
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    salt_counts_json = json.dumps(
        [bucket_sizes.get(i, 0) // rows_per_salt + 1 for i in range(num_buckets)]
    )
    num_salts = get(from_json(lit(salt_counts_json), "array<bigint>"), bucket)
    salted = rows.withColumn(LANE, pmod(xxhash64(id_column), num_salts))
    replicated = table.withColumn(LANE, explode(sequence(lit(0), num_salts - 1)))
    salted, replicated = (
        df.repartition(num_tasks, *keys, LANE) for df in (salted, replicated)
    )
    return salted, replicated.hint("shuffle_hash")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so that null matches null."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
