"""Clustering of users by the times of day at which they travel."""

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from wayfold.session import map_concurrently
from wayfold.sources.scratch import materialize, new_output_path
from wayfold.sources.tables import read_activities

_HOURS_PER_BUCKET = 4
_SHARE_COLUMNS = {f"share_{hour:02d}": hour for hour in range(0, 24, _HOURS_PER_BUCKET)}
# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = range(4)
_MAX_ITERATIONS = 50


def cluster_user_habits(
    spark: SparkSession,
    data_dir: str,
    *,
    n_clusters: int = 4,
    min_activities: int = 5,
    target: str | None = None,
) -> DataFrame:
    """Return each user's share of activity starts per four-hour bucket and their k-means cluster.

    Users below ``min_activities`` are excluded. Cluster ``centres`` are written under ``target``.
    """
    hour = F.hour("start_date_time")
    shares = (
        (
            count_if(hour.between(start, start + _HOURS_PER_BUCKET - 1)) / count("*")
        ).alias(name)
        for name, start in _SHARE_COLUMNS.items()
    )
    users = materialize(
        read_activities(spark, data_dir)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*shares, count("*").alias("n_activities"))
        .filter(col("n_activities") >= min_activities)
        .drop("n_activities")
        .sortWithinPartitions("user_id")
    )
    if users.isEmpty():
        return users.withColumn("cluster", lit(0))
    vectors = VectorAssembler(
        inputCols=list(_SHARE_COLUMNS), outputCol="features"
    ).transform(users)
    kmeans = KMeans(k=n_clusters, maxIter=_MAX_ITERATIONS, predictionCol="cluster")
    models = map_concurrently(
        spark, lambda seed: kmeans.fit(vectors, {kmeans.seed: seed}), _SEEDS
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centres = [
        {"cluster": cluster, **dict(zip(_SHARE_COLUMNS, centre))}
        for cluster, centre in enumerate(best_model.clusterCenters())
    ]
    target = target or new_output_path(spark, "habit-model")
    spark.createDataFrame(pa.Table.from_pylist(centres)).write.parquet(
        f"{target}/centres"
    )
    return best_model.transform(vectors).drop("features")
