"""Anomaly scoring for activities whose movement is atypical for their transportation mode."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sequence,
    struct,
    when,
)

from wayfold.functions.activity import is_labeled
from wayfold.learning.features import build_activity_features
from wayfold.operators.hot_keys import join_summary
from wayfold.sources.scratch import materialize, new_output_path, save
from wayfold.sources.tables import read_activities, read_points

# Lower bound on a mode's spread for each scored feature. Both features are log-scaled: "speed" is
# the cruising speed, and "jump" is how far the fastest segment exceeds the others.
_MIN_SPREAD = {"speed": 0.1, "jump": 0.3}
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Nearest modes are looked up by speed in 1% buckets, up to 20,000 km per second.
_SPEED_STEP = 0.01
_MAX_SPEED_STEP = 1810


def fit_profiles(activities: DataFrame, min_examples: int) -> DataFrame:
    """Fit each feature's median (``usual``) and ``spread`` for every mode with enough examples.

    Both are derived from quartiles, so they are robust to the outliers being detected.
    """

    def feature_stats(feature: str) -> Column:
        q1, median, q3 = (
            percentile_approx(feature, [0.25, 0.5, 0.75])[i] for i in range(3)
        )
        spread = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(_MIN_SPREAD[feature]))
        return struct(median.alias("usual"), spread.alias("spread")).alias(feature)

    return (
        activities.filter(is_labeled())
        .groupBy("transportation_mode")
        .agg(count("*").alias("n_examples"), *map(feature_stats, _MIN_SPREAD))
        .filter(col("n_examples") >= min_examples)
    )


def with_reference_profiles(activities: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the profiles of each activity's ``own`` mode and of the ``nearest`` mode by speed.

    The most likely mode is precomputed for a fixed set of speed buckets, and activities are
    joined to that lookup table.
    """
    mode_profiles = profiles.select(
        "transportation_mode", struct(*profiles.columns).alias("own")
    )
    # The likelihood of the speed under each mode, with the mode's frequency as the prior.
    log_weight = log(col("own.n_examples") / col("own.speed.spread"))
    log_posterior = log_weight - _robust_z_score("speed", col("own")) ** 2 / 2
    nearest_modes = (
        mode_profiles.withColumn(
            "step", explode(sequence(lit(0), lit(_MAX_SPEED_STEP)))
        )
        .withColumn("speed", col("step") * _SPEED_STEP)
        .groupBy("step")
        .agg(F.max(struct(log_posterior, "own"))["own"].alias("nearest"))
    )
    bucketed = activities.join(mode_profiles, "transportation_mode", "left").withColumn(
        "step", F.round(col("speed") / _SPEED_STEP).cast("int")
    )
    return join_summary(bucketed, nearest_modes, "step", "left").drop("step")


def unusual_activities(
    spark: SparkSession,
    data_dir: str,
    *,
    max_score: float = 3.5,
    min_examples: int = 5,
    target: str | None = None,
) -> DataFrame:
    """Score activities by how far they deviate from their mode's movement profile.

    ``score`` is the larger of two robust z-scores: cruising speed (absolute) and the largest
    speed spike. An activity with no mode, or whose mode has fewer than ``min_examples`` examples,
    is scored against the nearest mode. ``finding`` is 'usual' for scores up to ``max_score``.
    Above that, it is 'mislabeled' if the nearest mode fits but the labeled one does not, 'faulty'
    for a speed spike, and 'unfamiliar' for a speed that fits no mode. Both columns are null if no
    mode has enough examples. The fitted profiles are saved to ``{target}/model``.
    """
    features = build_activity_features(
        read_activities(spark, data_dir), read_points(spark, data_dir)
    )
    activities = materialize(
        features.select(
            "activity_id",
            "user_id",
            col("actual_mode").alias("transportation_mode"),
            "cruise_kmh",
            "peak_kmh",
            log1p("cruise_kmh").alias("speed"),
            (log1p("peak_kmh") - log1p("fast_kmh")).alias("jump"),
        )
    )
    target = target or new_output_path(spark, "movement-profiles")
    profiles = save(fit_profiles(activities, min_examples), f"{target}/model")

    baseline = coalesce("own", "nearest")
    speed_z = F.abs(_robust_z_score("speed", baseline))
    jump_z = _robust_z_score("jump", baseline)
    nearest_fits = F.abs(_robust_z_score("speed", col("nearest"))) <= max_score / 2
    finding = (
        when((speed_z > max_score) & nearest_fits, "mislabeled")
        .when(jump_z > max_score, "faulty")
        .when(speed_z > max_score, "unfamiliar")
        .when(baseline.isNotNull(), "usual")
    )
    return with_reference_profiles(activities, profiles).select(
        "activity_id",
        "user_id",
        "transportation_mode",
        col("nearest.transportation_mode").alias("nearest_mode"),
        greatest(speed_z, jump_z).alias("score"),
        finding.alias("finding"),
        "cruise_kmh",
        expm1(baseline["speed"]["usual"]).alias("usual_kmh"),
        "peak_kmh",
    )


def _robust_z_score(feature: str, profile: Column) -> Column:
    return (col(feature) - profile[feature]["usual"]) / profile[feature]["spread"]
