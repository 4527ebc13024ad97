"""Clustering of entities by feed behaviour (e.g. busy, stale or delayed), so each cluster can have its own settings."""

from __future__ import annotations

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log, unix_seconds

from tickwarden.operators.ingest import filter_valid_quotes
from tickwarden.sources.scratch import materialize


def build_feed_features(
    quotes: DataFrame, min_records: int = 20, max_delay: int = 300
) -> DataFrame:
    """Compute each entity's valid quote count, duplicate timestamp rate and rate of delays over ``max_delay``."""
    is_delayed = unix_seconds("received_at") - max_delay > col("lastupdatedate")
    record_count = F.sum("copies")
    return (
        filter_valid_quotes(quotes)
        .groupBy("entityname", "lastupdatedate")
        .agg(count("*").alias("copies"), count_if(is_delayed).alias("delayed"))
        .groupBy("entityname")
        .agg(
            record_count.alias("records"),
            ((record_count - count("*")) / record_count).alias("repeat_share"),
            (F.sum("delayed") / record_count).alias("delayed_share"),
        )
        .filter(col("records") >= min_records)
    )


def cluster_feeds(
    quotes: DataFrame, num_clusters: int = 5, starts: int = 3, max_iterations: int = 300
) -> DataFrame:
    """Add ``cluster_id`` to ``build_feed_features``, using the best of several k-means runs on standardised features.

    Warns if the best run has not converged within ``max_iterations``.
    """
    features = materialize(build_feed_features(quotes))
    if features.isEmpty():
        return features.withColumn("cluster_id", lit(0))
    assembler = VectorAssembler(
        inputCols=["size", "repeat_share", "delayed_share"], outputCol="habits"
    )
    vectors = assembler.transform(features.withColumn("size", log("records")))
    scaled = (
        StandardScaler(inputCol="habits", outputCol="features", withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    k_means = KMeans(k=num_clusters, maxIter=max_iterations, predictionCol="cluster_id")
    models = [k_means.fit(scaled, {k_means.seed: seed}) for seed in range(starts)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_iterations:
        warnings.warn(
            f"k-means has not converged in {max_iterations} iterations",
            RuntimeWarning,
            stacklevel=2,
        )
    return best_model.transform(scaled).select(*features.columns, "cluster_id")
