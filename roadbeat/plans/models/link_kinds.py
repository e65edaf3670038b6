"""Cluster links by mean speed ratio and fraction of stationary readings."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, avg, col, count, least, lit

from roadbeat.catalog import job
from roadbeat.functions.readings import STATIONARY_SPEED, is_valid_reading
from roadbeat.operators.trajectories import join_roads
from roadbeat.sources.tables import read_tables
from roadbeat.streaming.batches import cached
from roadbeat.workspace import materialize

_FEATURE_COLUMNS = ("speed_ratio", "stopped_share")

# A single k-means initialization often converges to a poor local optimum.
_NUM_INITIALIZATIONS = 8


def link_profiles(
    trajectories: DataFrame, roads: DataFrame, min_rows: int = 20
) -> DataFrame:
    """Compute each link's mean ratio to free-flow speed and fraction of stationary readings."""
    return (
        join_roads(trajectories.filter(is_valid_reading("v")), roads, "free_flow_speed")
        .groupBy("link")
        .agg(
            count("*").alias("rows"),
            avg(least(col("v") / col("free_flow_speed"), lit(1.0))).alias(
                "speed_ratio"
            ),
            avg((col("v") < STATIONARY_SPEED).cast("double")).alias("stopped_share"),
        )
        .filter(col("rows") >= min_rows)
        .drop("rows")
    )


def k_means(profiles: DataFrame, kinds: int) -> DataFrame:
    """Add a ``cluster`` from the lowest-cost k-means run, numbered by ascending speed ratio."""
    features = array_to_vector(array(*_FEATURE_COLUMNS)).alias("features")
    # Deduplicate profiles into weighted points so no initialization picks the same centroid twice.
    with cached(
        profiles.groupBy(*_FEATURE_COLUMNS).count().select(features, "count")
    ) as points:
        if points.count() < 2:
            return profiles.withColumn("cluster", lit(0))

        def fit(seed: int) -> KMeansModel:
            return KMeans(
                k=kinds, weightCol="count", maxIter=1000, tol=1e-3, seed=seed
            ).fit(points)

        with ThreadPoolExecutor(_NUM_INITIALIZATIONS) as pool:
            best_model = min(
                pool.map(fit, range(_NUM_INITIALIZATIONS)),
                key=lambda model: model.summary.trainingCost,
            )

    assignments = best_model.transform(profiles.select("*", features))
    centroids = (
        assignments.groupBy("prediction").agg(*map(avg, _FEATURE_COLUMNS)).collect()
    )
    clusters_by_speed = [
        row.prediction for row in sorted(centroids, key=lambda row: row[1:])
    ]
    cluster_id = array_position(lit(clusters_by_speed), col("prediction")) - 1
    return assignments.select(
        *profiles.columns, cluster_id.cast("int").alias("cluster")
    )


@job
def cluster_links(spark: SparkSession, data_dir: str, kinds: int = 4) -> DataFrame:
    """Group links into clusters (four by default), from mostly stationary to free-flowing."""
    profiles = link_profiles(
        *read_tables(spark, data_dir, "trajectories", "road_links")
    )
    return k_means(materialize(profiles, "link-profiles"), kinds)
