"""K-means clustering of countries by development profile."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, avg, get, sqrt

from almanark.learning.scaling import Scaling
from almanark.session import run_concurrently


@dataclass(frozen=True)
class ClusterModel(Scaling):
    """The centroids used for assignment (``centres``) and the mean of each cluster's members, in standardised units."""

    centres: list[list[float]]
    member_means: list[list[float]]


def fit(
    profiles: DataFrame, columns: Sequence[str], n_clusters: int = 4, n_init: int = 3
) -> ClusterModel:
    """Fit k-means on standardised profiles, producing fewer than ``n_clusters`` only if too few are distinct.

    A poor initialisation wastes clusters on individual misreported countries, so the best of ``n_init`` fits is kept.
    """
    scaling = Scaling.fit(profiles, columns)
    centroids = [[0.0] * len(columns)]
    if any(scaling.deviations):
        vectors = profiles.select(array_to_vector(scaling.point()).alias("features"))
        # The default block solver fails when there are fewer distinct points than clusters.
        estimators = [
            KMeans(k=n_clusters, seed=seed, maxIter=100, tol=2e-3, solver="row")
            for seed in range(n_init)
        ]
        candidates = run_concurrently(
            profiles.sparkSession,
            (partial(estimator.fit, vectors) for estimator in estimators),
        )
        best_model = min(
            candidates, key=lambda candidate: candidate.summary.trainingCost
        )
        centroids = sorted(
            centroid.tolist() for centroid in best_model.clusterCenters()
        )
    model = ClusterModel(**asdict(scaling), centres=centroids, member_means=centroids)

    # K-means stops at a convergence tolerance, so its centroids only approximate the cluster means.
    mean_vector = array(*map(avg, scaling.coordinates()))
    means = dict(assign(profiles, model).groupBy("cluster").agg(mean_vector).collect())
    return replace(
        model,
        member_means=[
            means.get(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids)
        ],
    )


def assign(profiles: DataFrame, model: ClusterModel) -> DataFrame:
    """Add each profile's ``cluster`` ID (ordered by the first feature) and its ``distance`` to the cluster mean."""
    distances = _centroid_distances(model, model.centres)
    cluster_id = (array_position(distances, array_min(distances)) - 1).cast("int")
    assigned = profiles.withColumn("cluster", cluster_id)
    return assigned.withColumn(
        "distance", get(_centroid_distances(model, model.member_means), "cluster")
    )


def _centroid_distances(
    scaling: Scaling, centroids: Sequence[Sequence[float]]
) -> Column:
    coordinates = scaling.coordinates()
    squared_distances = (
        sum((x - c) ** 2 for x, c in zip(coordinates, centroid, strict=True))
        for centroid in centroids
    )
    return array(*map(sqrt, squared_distances))
