"""Prediction of a trip's destination grid cell from the user's trip history."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from wayfold.functions.aggregates import top_value
from wayfold.functions.geo import cell_key, decode_cell_key
from wayfold.learning.features import TEST_FROM, starts_before
from wayfold.operators.tracks import endpoint_cells
from wayfold.sources.scratch import materialize, new_output_path, save
from wayfold.sources.tables import read_activities, read_points

# Users tend to make return trips, so each trip also counts in reverse with a lower weight.
_RETURN_WEIGHT = 0.5


def fit_destinations(trips: DataFrame) -> DataFrame:
    """Compute the most likely destination for each user and ``origin`` by weighted trip count.

    A row with a null origin holds the user's most visited cell, the fallback for unseen origins.
    """
    forward_trips = trips.select("user_id", "origin", "dest", lit(1.0).alias("weight"))
    reverse_trips = trips.select("user_id", "dest", "origin", lit(_RETURN_WEIGHT))
    weighted_trips = forward_trips.union(reverse_trips)
    return (
        weighted_trips.filter(col("origin") != col("dest"))
        .union(weighted_trips.withColumn("origin", lit(None)))
        .groupBy("user_id", "origin", "dest")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("user_id", "origin")
        .agg(top_value("dest", "weight").alias("likeliest"))
    )


def with_predicted_destination(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``predicted`` cell key, dropping trips whose user is not in the model."""
    fallbacks = model.filter(isnull("origin")).selectExpr(
        "user_id", "likeliest AS most_visited"
    )
    return (
        trips.join(fallbacks, "user_id")
        .join(model, ["user_id", "origin"], "left")
        .select(
            *trips.columns, coalesce("likeliest", "most_visited").alias("predicted")
        )
    )


def predict_destination(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: datetime.date = TEST_FROM,
    cells_per_degree: int = 100,
    target: str | None = None,
) -> DataFrame:
    """Train on trips before ``test_from`` and predict destinations for those users' later trips.

    Predictions use only the trip's user and origin. The ``model`` is written under ``target``.
    """
    target = target or new_output_path(spark, "destination-model")
    endpoints = endpoint_cells(read_points(spark, data_dir), cells_per_degree).filter(
        col("n_located") >= 2
    )
    trips = materialize(
        read_activities(spark, data_dir)
        .filter(col("user_id").isNotNull())
        .join(endpoints, "activity_id")
        .select(
            "activity_id",
            "user_id",
            starts_before(test_from).alias("is_earlier"),
            cell_key("origin").alias("origin"),
            cell_key("dest").alias("dest"),
        )
    )
    model = save(fit_destinations(trips.filter("is_earlier")), f"{target}/model")
    predictions = with_predicted_destination(trips.filter(~col("is_earlier")), model)
    cell_cols = [
        *decode_cell_key("dest", "dest"),
        *decode_cell_key("predicted", "predicted"),
    ]
    return predictions.select("activity_id", "user_id", *cell_cols)
