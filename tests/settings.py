"""Spark session settings that simulate large-scale execution on small tables."""

# Use multiple input partitions, and disable automatic broadcast joins and partition coalescing.
DISTRIBUTED_SETTINGS = {
    "spark.sql.leafNodeDefaultParallelism": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Also lower the AQE thresholds so that a partition of a few kilobytes can count as skewed.
SKEW_JOIN_SETTINGS = {
    **DISTRIBUTED_SETTINGS,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
}
