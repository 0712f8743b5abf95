"""Cluster airports by the distribution of their delay causes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.schemas import CAUSES
from flightlens.scratch import checkpoint

SHARE_COLUMNS = tuple(f"{cause}_share" for cause in CAUSES)

# Maximum acceptable ratio of the within-cluster sum of squares to the total sum of squares.
ACCEPTABLE_SPREAD = 0.6

_MAX_STARTS = 8
_MAX_ITERATIONS = 500


def compute_cause_shares(flights: DataFrame) -> DataFrame:
    """Compute each cause's share of positive delay minutes for every origin with any delay."""
    delay_minutes = (
        flights.filter(F.col("originairportid").isNotNull() & (F.greatest(*CAUSES) > 0))
        .groupBy("originairportid")
        .agg(*(F.sum(F.greatest(cause, F.lit(0))).alias(cause) for cause in CAUSES))
    )
    total_sql = " + ".join(CAUSES)
    share_exprs = [
        f"{cause} / ({total_sql}) AS {share_col}"
        for cause, share_col in zip(CAUSES, SHARE_COLUMNS)
    ]
    return delay_minutes.selectExpr("originairportid", *share_exprs)


def cluster_by_cause_shares(
    flights: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return cause shares with a k-means ``cluster_no``, numbered from 1 by smallest airport id."""
    # Sort so that the random initialisation, and hence the result, is independent of input order.
    shares = checkpoint(compute_cause_shares(flights).orderBy("originairportid"))
    labelled = checkpoint(_with_cluster_label(shares, num_clusters, seed))
    min_airport_ids = (
        labelled.groupBy("label").agg(F.min("originairportid").alias("first")).collect()
    )
    labels = [row.label for row in sorted(min_airport_ids, key=lambda row: row.first)]
    cluster_no = F.array_position(F.lit(labels).cast("array<string>"), F.col("label"))
    return labelled.select(*shares.columns, cluster_no.cast("int").alias("cluster_no"))


def _with_cluster_label(shares: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add a string ``label`` column with at most ``num_clusters`` distinct values.

    Each k-means run continues until the assignments converge. It is restarted with a new seed
    while a cluster is empty or the training cost is too high, and the best model is used.
    """
    share_array = F.array(*SHARE_COLUMNS)
    distinct_count, total_ss = shares.agg(
        F.count_distinct(*SHARE_COLUMNS),
        F.count("*") * sum(map(F.var_pop, SHARE_COLUMNS)),
    ).first()
    if distinct_count <= num_clusters:
        return shares.withColumn("label", share_array.cast("string"))

    features = shares.withColumn("features", array_to_vector(share_array))
    candidates = []
    for attempt in range(_MAX_STARTS):
        model = KMeans(
            k=num_clusters, seed=seed + attempt, tol=0, maxIter=_MAX_ITERATIONS
        ).fit(features)
        empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        candidates.append((empty_clusters, model.summary.trainingCost, attempt, model))
        if (
            not empty_clusters
            and model.summary.trainingCost <= ACCEPTABLE_SPREAD * total_ss
        ):
            break
    *_, best_model = min(candidates)
    return best_model.transform(features).selectExpr(
        *shares.columns, "string(prediction) AS label"
    )
