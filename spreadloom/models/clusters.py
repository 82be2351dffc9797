"""K-means clustering of panels into peer groups, based on their profiles over the last year."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    count,
    get,
    lit,
    sqrt,
    transform,
    zip_with,
)

from spreadloom.errors import NotConvergedError
from spreadloom.functions.numbers import snap_to_zero
from spreadloom.operators.neighbors import PROFILE_MONTHS
from spreadloom.sources.workspace import Workspace

NUM_CLUSTERS = 5

# K-means has converged once no centroid moves further than this in one iteration.
CENTRE_TOLERANCE = 0.002

_MAX_ATTEMPTS = 10


def cluster_panels(
    workspace: Workspace,
    profiles: DataFrame,
    n_clusters: int = NUM_CLUSTERS,
    max_passes: int = 1000,
) -> DataFrame:
    """Return each panel's cluster and its distance to the cluster centroid.

    A cluster's id is its smallest ``panel_id``. Centroids are saved to ``models/cluster_centres``.
    Raises ``NotConvergedError`` unless k-means converges in fewer than ``max_passes`` iterations.
    """
    assignments = _assign_clusters(profiles, n_clusters, max_passes)
    mean_profile = array(
        *[avg(get("profile", month)) for month in range(PROFILE_MONTHS)]
    )
    centroids = workspace.table("models/cluster_centres").overwrite(
        assignments.groupBy("cluster").agg(
            F.min("panel_id").alias("cluster_id"),
            count("*").alias("n_panels"),
            mean_profile.alias("centre"),
        )
    )
    squared_diffs = zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    distance = snap_to_zero(
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    )
    # There is one row per cluster, so the broadcast size is bounded by n_clusters.
    with_centroids = assignments.join(broadcast(centroids), "cluster")
    return with_centroids.select("panel_id", "cluster_id", distance.alias("distance"))


def _assign_clusters(
    profiles: DataFrame, n_clusters: int, max_passes: int
) -> DataFrame:
    """Add a ``cluster`` label. No cluster is empty unless there are too few distinct profiles."""
    rounded = profiles.withColumn(
        "shape", transform("profile", lambda x: F.round(x, 9))
    )
    effective_k = rounded.select("shape").distinct().limit(n_clusters).count()
    if effective_k < 2:
        return profiles.withColumn("cluster", lit(0))
    features_df = rounded.withColumn("features", array_to_vector("shape"))
    estimator = KMeans(k=effective_k, tol=CENTRE_TOLERANCE, maxIter=max_passes)
    for attempt in range(_MAX_ATTEMPTS):
        # Random initialization can yield too few centroids, so each retry uses more init steps.
        model = (
            estimator.setSeed(attempt)
            .setInitSteps(2 + effective_k * attempt)
            .fit(features_df)
        )
        if model.summary.numIter >= max_passes:
            raise NotConvergedError(
                f"the cluster centres still move after {max_passes} passes"
            )
        if sum(size > 0 for size in model.summary.clusterSizes) == effective_k:
            return model.transform(features_df).selectExpr(
                *profiles.columns, "prediction AS cluster"
            )
    raise RuntimeError(f"k-means left a cluster empty in {_MAX_ATTEMPTS} attempts")
