"""Transport mode prediction from an activity's movement features."""

import datetime
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnull, lit, when, xxhash64

from wayfold.learning.classifier import (
    MAX_EXAMPLES,
    fit_classifier,
    save_and_reload,
    with_predicted_mode,
)
from wayfold.learning.features import (
    MOVEMENT_FEATURES,
    TEST_FROM,
    build_activity_features,
    starts_before,
)
from wayfold.operators.ordering import RangePartitionedRows
from wayfold.session import map_concurrently
from wayfold.sources.scratch import materialize, new_output_path, save
from wayfold.sources.tables import read_activities, read_points

log = logging.getLogger(__name__)


def predict_transport_mode(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: datetime.date = TEST_FROM,
    max_examples: int = MAX_EXAMPLES,
    target: str | None = None,
) -> DataFrame:
    """Train on labeled activities before ``test_from`` and predict modes for all activities.

    Training uses at most ``max_examples`` activities. The ``model``, ``predictions`` and
    ``accuracy`` on later labeled activities are written under ``target``. Accuracy is also logged.
    """
    target = target or new_output_path(spark, "mode-model")
    role = when(isnull("actual_mode"), "unlabeled").when(
        starts_before(test_from), "train"
    )
    features = build_activity_features(
        read_activities(spark, data_dir), read_points(spark, data_dir)
    )
    features = materialize(features.withColumn("role", role.otherwise("test")))

    model = fit_classifier(
        features.filter(col("role") == "train"), MOVEMENT_FEATURES, max_examples
    )
    predictions = with_predicted_mode(
        features, save_and_reload(model, f"{target}/model")
    )
    predictions = save(
        predictions.select(
            "activity_id", "role", "actual_mode", "predicted_mode", "confidence"
        ),
        f"{target}/predictions",
    )
    _report_accuracy(predictions.filter(col("role") == "test"), "role", target)
    return predictions


def cross_validate_mode_model(
    spark: SparkSession,
    data_dir: str,
    *,
    n_folds: int = 5,
    max_examples: int = MAX_EXAMPLES,
    target: str | None = None,
) -> DataFrame:
    """Return out-of-fold predictions for labeled activities, with folds grouped by user.

    Users are split evenly across folds, and each model is trained on at most ``max_examples``
    activities. The ``predictions``, per-fold ``accuracy`` and ``confusion`` matrix (counts by
    actual and predicted mode) are written under ``target``.
    """
    target = target or new_output_path(spark, "mode-validation")
    activities = read_activities(spark, data_dir).dropna(
        subset=["user_id", "transportation_mode"]
    )
    features = materialize(
        build_activity_features(activities, read_points(spark, data_dir))
    )
    features = materialize(features.join(_assign_folds(features, n_folds), "user_id"))

    def predict_fold(fold: int) -> DataFrame:
        model = fit_classifier(
            features.filter(col("fold") != fold), MOVEMENT_FEATURES, max_examples
        )
        return with_predicted_mode(features.filter(col("fold") == fold), model)

    predictions = reduce(
        DataFrame.unionByName,
        map_concurrently(spark, predict_fold, range(1, n_folds + 1)),
    )
    predictions = save(
        predictions.select(
            "activity_id", "user_id", "actual_mode", "fold", "predicted_mode"
        ),
        f"{target}/predictions",
    )
    _report_accuracy(predictions, "fold", target)
    confusion_matrix = predictions.groupBy("actual_mode", "predicted_mode").count()
    confusion_matrix.write.parquet(f"{target}/confusion")
    return predictions


def _assign_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Order users by hash and assign them to folds round-robin."""
    users = materialize(
        df.select(xxhash64("user_id").alias("shuffled"), "user_id").distinct()
    )
    numbered = RangePartitionedRows(users, ["shuffled", "user_id"]).with_running_totals(
        {"turn": lit(1)}
    )
    return numbered.select(
        "user_id", ((col("turn") - 1) % n_folds + 1).cast("int").alias("fold")
    )


def _report_accuracy(predictions: DataFrame, group_col: str, target: str) -> None:
    is_correct = col("predicted_mode").eqNullSafe(col("actual_mode"))
    accuracy = predictions.groupBy(group_col).agg(
        avg(is_correct.cast("double")).alias("accuracy"),
        count("*").alias("n_activities"),
    )
    for row in sorted(save(accuracy, f"{target}/accuracy").collect()):
        log.info("Mode accuracy for %s %s: %.3f over %d activities", group_col, *row)
