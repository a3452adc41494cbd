"""Customer segmentation using k-means clustering instead of rule-based scoring."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.ml.preparation import SEED, scaling_statistics, standard_scale
from cartlens.operators.rfm import MEASURES
from cartlens.runtime import checkpoint
from cartlens.schemas import CUSTOMER_UNIQUE_ID

_FEATURE_COLUMNS = [f"z_{measure}" for measure in MEASURES]
_MAX_ITERATIONS = 300
_MAX_STARTS = 5
# The fit has converged when no centroid moves further than this, in standard deviations.
_TOLERANCE = 1e-3


class NotConvergedError(RuntimeError):
    """Raised when no k-means attempt converges with every cluster non-empty."""


def rfm_clusters(segments: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each customer's standardised RFM measures, ``cluster`` and ``distance`` to its centroid.

    Measures are log-transformed so that a few resellers do not form outlier clusters.
    """
    log_measures = segments.select(
        CUSTOMER_UNIQUE_ID,
        "segment",
        *(F.log1p(F.greatest(name, F.lit(0))).alias(name) for name in MEASURES),
    )
    customers = standard_scale(
        log_measures, scaling_statistics(log_measures, MEASURES)
    ).drop(*MEASURES)
    features = array_to_vector(F.array(*_FEATURE_COLUMNS))
    # Deduplicate points before fitting and use their counts as sample weights.
    points = checkpoint(
        customers.groupBy(*_FEATURE_COLUMNS).count().withColumn("features", features)
    )
    point_count = points.count()
    if point_count < 2:
        return customers.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})

    model = _fit_kmeans(points, min(num_clusters, point_count))
    centroids = (
        model.transform(points)
        .groupBy("cluster")
        .agg(
            *(
                (F.sum(F.col(feature) * F.col("count")) / F.sum("count")).alias(
                    f"centre_{feature}"
                )
                for feature in _FEATURE_COLUMNS
            )
        )
    )
    distance = F.sqrt(
        sum(
            (F.col(feature) - F.col(f"centre_{feature}")) ** 2
            for feature in _FEATURE_COLUMNS
        )
    )
    return (
        model.transform(customers.withColumn("features", features))
        .join(F.broadcast(centroids), "cluster")
        .select(*customers.columns, "cluster", distance.alias("distance"))
    )


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying in the rare case that it fails to converge or leaves a cluster empty."""
    for attempt in range(_MAX_STARTS):
        model = KMeans(
            k=num_clusters,
            weightCol="count",
            predictionCol="cluster",
            initSteps=2 + attempt,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            seed=SEED + attempt,
        ).fit(points)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if num_nonempty == num_clusters and model.summary.numIter < _MAX_ITERATIONS:
            return model
    raise NotConvergedError(
        f"k-means did not settle on {num_clusters} clusters in {_MAX_STARTS} starts."
    )
