"""Size-bounded sampling of labeled texts and minibatch iteration for classifier training."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from stockwright.llm.support.execution import broadcast_if_small, settle


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic, uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def balanced_sample(examples: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Sample distinct, untruncated ``examples(text, label, ...)`` with an equal budget per label.

    The sample is limited to ``max_rows`` rows and roughly ``max_bytes`` of text. ``weight`` is the
    inverse sampling rate. Rows containing nulls are dropped. The sample and its order depend only
    on the texts and labels, not on ids or partitioning.
    """
    examples = examples.dropna()
    label_stats = settle(
        examples.groupBy("label").agg(
            count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes")
        )
    )
    downsample_factor = (
        greatest(col("rows") / max_rows, col("bytes") / max_bytes) * label_stats.count()
    )
    weights = label_stats.select(
        "label", greatest(downsample_factor, lit(1.0)).alias("weight")
    )
    return (
        examples.join(broadcast_if_small(weights), "label")
        .filter(uniform_hash("text") * col("weight") < 1)
        .distinct()
        .orderBy(xxhash64(*sorted(examples.columns)))
        .limit(max_rows)
        .toArrow()
    )


def iter_minibatches(
    rows: np.ndarray, batch_size: int, epochs: int, min_steps: int
) -> Iterator[np.ndarray]:
    """Yield shuffled minibatches for ``epochs`` epochs, or more if needed to reach ``min_steps``."""
    rng = np.random.default_rng(0)
    steps_per_epoch = ceil(len(rows) / batch_size)
    for _ in range(
        max(epochs, ceil(min_steps / steps_per_epoch)) if steps_per_epoch else 0
    ):
        yield from np.array_split(rng.permutation(rows), steps_per_epoch)
