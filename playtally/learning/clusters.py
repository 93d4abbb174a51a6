"""Player segmentation using k-means on behavioural features."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from playtally.functions.events import is_type
from playtally.learning.linear import feature_vector
from playtally.operators.frames import literal_frame
from playtally.runtime import map_concurrently, snapshot
from playtally.schema import AD, LEVEL_COMPLETE, PURCHASE

BEHAVIOUR_FEATURES = ("sessions", "active_days", "levels", "ads", "purchases")
NUM_CLUSTERS = 4
# k-means|| spreads out the initial centres; random initialisation is less sensitive to outliers.
INIT_MODES = ("k-means||", "random", "random", "random")
MODEL_COLUMNS = {
    "cluster_id": "int",
    "centre": "array<double>",
    "means": "array<double>",
    "scales": "array<double>",
}


def player_behaviour(events: DataFrame) -> DataFrame:
    """Count sessions, active days, level completions, ads and purchases per user."""
    sessions = events.groupBy("user_id").agg(
        count_distinct("session_id").alias("sessions")
    )
    activity = events.groupBy("user_id").agg(
        count_distinct("event_date").alias("active_days"),
        count_if(is_type(LEVEL_COMPLETE)).alias("levels"),
        count_if(is_type(AD)).alias("ads"),
        count_if(is_type(PURCHASE)).alias("purchases"),
    )
    return sessions.join(activity, "user_id")


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (log1p(name) - mean) * scale
        for name, mean, scale in zip(BEHAVIOUR_FEATURES, means, scales)
    ]


def _fit_best_centres(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Return the centres of the k-means run with the fewest empty clusters, then lowest cost."""
    if points.count() <= num_clusters:
        return [row.features.tolist() for row in points.collect()]

    def fit_with_seed(seed: int) -> tuple[int, float, list[list[float]]]:
        params = {"k": num_clusters, "weightCol": "count", "maxIter": 100, "tol": 0.01}
        model = KMeans(initMode=INIT_MODES[seed], seed=seed, **params).fit(points)
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        centres = [centre.tolist() for centre in model.clusterCenters()]
        return num_non_empty, -model.summary.trainingCost, centres

    *_, centres = max(
        map_concurrently(points.sparkSession, fit_with_seed, range(len(INIT_MODES)))
    )
    return centres


def fit_clusters(behaviour: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Fit k-means and return each cluster's centre and feature scaling, from least to most active.

    Users with identical features are grouped into one weighted point to shrink the training set.
    """
    spark = behaviour.sparkSession
    user_count, means, stddevs = behaviour.agg(
        count("*"),
        array(*(avg(log1p(name)) for name in BEHAVIOUR_FEATURES)),
        array(*(stddev_pop(log1p(name)) for name in BEHAVIOUR_FEATURES)),
    ).first()
    if not user_count:
        return literal_frame(spark, [], MODEL_COLUMNS)
    scales = [1 / stddev if stddev > 1e-12 else 0.0 for stddev in stddevs]
    features = feature_vector(_standardise_features(means, scales)).alias("features")
    points = snapshot(
        behaviour.groupBy(*BEHAVIOUR_FEATURES).count().select(features, "count"),
        "points",
    )
    rows = [
        {"cluster_id": cluster_id, "centre": centre, "means": means, "scales": scales}
        for cluster_id, centre in enumerate(
            sorted(_fit_best_centres(points, num_clusters), key=sum)
        )
    ]
    return literal_frame(spark, rows, MODEL_COLUMNS)


def assign_clusters(behaviour: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `cluster_id` of the nearest centre in a saved model, including for unseen players."""
    distances = [
        struct(
            sum(
                F.pow(value - centre_value, 2)
                for value, centre_value in zip(
                    _standardise_features(row.means, row.scales), row.centre
                )
            ).alias("distance"),
            lit(row.cluster_id).alias("cluster_id"),
        )
        for row in model.collect()
    ]
    nearest = array_min(array(*distances))["cluster_id"] if distances else lit(None)
    return behaviour.withColumn("cluster_id", nearest.cast("int"))
