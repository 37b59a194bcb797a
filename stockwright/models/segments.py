"""Cluster suppliers by delivery performance."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, stddev_pop

from stockwright.functions.amounts import total
from stockwright.functions.logic import all_not_null, translate
from stockwright.functions.scoring import is_on_time
from stockwright.operators.suppliers import mean_rating
from stockwright.sources.scratch import pin

FEATURE_COLUMNS = ["on_time_share", "avg_rating", "rejection_rate"]
SUPPLIERS_PER_TASK = 1_000_000
SEED = 1


def compute_supplier_features(deliveries: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute on-time, quality and rejection metrics per known supplier from rated deliveries."""
    return (
        deliveries.filter(all_not_null("quality_rating") & (col("qty_delivered") > 0))
        .groupBy("supplier_id")
        .agg(
            (count_if(is_on_time()) / count("*")).alias("on_time_share"),
            mean_rating().alias("avg_rating"),
            (total("qty_rejected") / F.sum("qty_delivered")).alias("rejection_rate"),
        )
        .join(suppliers, "supplier_id", "left_semi")
    )


def segment_suppliers(features: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add a k-means ``segment`` to the output of ``compute_supplier_features``.

    Segments are numbered by descending mean rating. Features are scaled to unit variance first, and
    constant features are ignored.
    """
    features = pin(features)
    stddev_exprs = (F.round(stddev_pop(name), 10) for name in FEATURE_COLUMNS)
    supplier_count, *stddevs = features.agg(count("*"), *stddev_exprs).first()
    scaled = [
        col(name) / stddev for name, stddev in zip(FEATURE_COLUMNS, stddevs) if stddev
    ]
    if not scaled:
        return features.withColumn("segment", lit(0))
    # Initial centroids are sampled per partition. Partition and sort deterministically so that the
    # centroids, and therefore the segments, are reproducible.
    points = (
        features.repartition(
            ceil(supplier_count / SUPPLIERS_PER_TASK) + 1, "supplier_id"
        )
        .sortWithinPartitions("supplier_id")
        .withColumn("features", array_to_vector(array(*scaled)))
    )
    model = KMeans(k=num_segments, seed=SEED, maxIter=100, predictionCol="cluster").fit(
        points
    )
    clustered = model.transform(points)
    ratings = clustered.groupBy("cluster").agg(
        F.round(avg("avg_rating"), 10).alias("rating")
    )
    ranked = sorted(ratings.collect(), key=lambda row: (-row.rating, row.cluster))
    cluster_to_segment = {row.cluster: rank for rank, row in enumerate(ranked)}
    segment = translate(col("cluster"), cluster_to_segment)
    return clustered.select(*features.columns, segment.alias("segment"))
