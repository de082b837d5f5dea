"""Evaluate the models on held-out data."""

import random
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, struct, when

from tests.rows import Fix, Tables, frame, label_line, offset_position, collect_sorted
from wayfold.learning.classifier import fit_classifier, with_predicted_mode
from wayfold.learning.destinations import predict_destination
from wayfold.learning.durations import predict_trip_duration
from wayfold.learning.features import TEST_FROM, starts_before
from wayfold.learning.habits import cluster_user_habits
from wayfold.learning.legs import (
    split_into_legs,
    split_mixed_mode_tracks,
    with_speed_bands,
)
from wayfold.learning.mode_chain import ModeChain
from wayfold.learning.modes import cross_validate_mode_model, predict_transport_mode
from wayfold.learning.unusual import unusual_activities
from wayfold.operators.tracks import endpoint_cells
from wayfold.sources.tables import read_activities, read_points

KMH = {"walk": 5, "bike": 16, "car": 50, "wait": 0}


def make_journey(rng, start, legs):
    """Generate GPS fixes at ten-second intervals from (mode, n_steps) legs."""
    speeds = [
        KMH[mode] * rng.uniform(0.8, 1.2)
        for mode, n_steps in legs
        for _ in range(n_steps)
    ]
    metres = np.cumsum([0, *speeds]) / 0.36
    return [
        Fix(start + 10 * step, *offset_position(46, 63, 0, east_m))
        for step, east_m in enumerate(metres)
    ]


def accuracy(predictions):
    return (predictions.predicted_mode == predictions.actual_mode).mean()


def test_mode_model_beats_baseline_without_label_leakage(spark, small_data, tmp_path):
    predictions = predict_transport_mode(
        spark, small_data, target=str(tmp_path / "model")
    )
    rows = predictions.toPandas()
    train = rows[rows.role == "train"]
    test = rows[rows.role == "test"]
    assert (
        accuracy(test)
        >= (test.actual_mode == train.actual_mode.mode()[0]).mean() + 0.25
    )
    assert set(rows.predicted_mode) <= set(train.actual_mode)
    assert rows.confidence.between(0, 1).all()
    assert spark.read.parquet(
        f"{tmp_path}/model/accuracy"
    ).first().accuracy == pytest.approx(accuracy(test))

    masked_mode = when(starts_before(TEST_FROM), col("transportation_mode")).otherwise(
        "hidden"
    )
    activities = spark.read.parquet(f"{small_data}/activities.parquet")
    activities.withColumn("transportation_mode", masked_mode).write.parquet(
        f"{tmp_path}/activities.parquet"
    )
    shutil.copy(f"{small_data}/trackpoints.parquet", tmp_path)
    masked_predictions = predict_transport_mode(spark, str(tmp_path))
    assert collect_sorted(
        masked_predictions.drop("role", "actual_mode")
    ) == collect_sorted(predictions.drop("role", "actual_mode"))


def test_mode_model_generalizes_to_unseen_users(spark, small_data, tmp_path):
    rows = cross_validate_mode_model(spark, small_data, target=str(tmp_path)).toPandas()
    users_per_fold = rows.groupby("fold").user_id.nunique()
    assert list(users_per_fold.index) == [1, 2, 3, 4, 5]
    assert users_per_fold.max() - users_per_fold.min() <= 1
    assert users_per_fold.sum() == rows.user_id.nunique()
    assert accuracy(rows) >= rows.actual_mode.value_counts(normalize=True).max() + 0.25
    assert spark.read.parquet(f"{tmp_path}/accuracy").count() == 5
    assert spark.read.parquet(f"{tmp_path}/confusion").groupBy().sum().first()[
        0
    ] == len(rows)


def test_duration_model_beats_median_baseline(spark, small_data):
    rows = predict_trip_duration(spark, small_data).toPandas()
    train = rows[rows.role == "train"]
    test = rows[rows.role == "test"]
    model_error, baseline_error = (
        (test.actual_s - prediction).abs().median()
        for prediction in (test.predicted_s, train.actual_s.median())
    )
    assert model_error <= 0.8 * baseline_error
    assert (rows.predicted_s > 0).all()


def test_destination_model_beats_per_user_most_frequent_baseline(spark, medium_data):
    endpoints = endpoint_cells(read_points(spark, medium_data), 100).where(
        "n_located >= 2"
    )
    trips = read_activities(spark, medium_data).join(endpoints, "activity_id")
    top_destinations = (
        trips.where(starts_before(TEST_FROM))
        .groupBy("user_id")
        .agg(F.mode(struct("dest_y", "dest_x"), deterministic=True).alias("favourite"))
    )
    rows = (
        predict_destination(spark, medium_data)
        .join(top_destinations, "user_id")
        .collect()
    )
    test_trips = trips.where(~starts_before(TEST_FROM)).join(
        top_destinations, "user_id"
    )
    n_correct = sum(
        (row.dest_y, row.dest_x) == (row.predicted_y, row.predicted_x) for row in rows
    )
    assert len(rows) == test_trips.count()
    assert n_correct > sum((row.dest_y, row.dest_x) == row.favourite for row in rows)


def test_predicted_destination_depends_on_origin(spark, tmp_path):
    tables, (home, work, gym, hotel) = Tables(), (1000, 1100, 1200, 1300)

    def add_trip(day, origin, dest, user="a"):
        fixes = [
            Fix(day * 86_400 + n, (cell + 0.5) / 100)
            for n, cell in enumerate([origin, dest])
        ]
        return tables.track(user, None, fixes)

    for day in range(4):
        for origin, dest in [(home, work), (work, gym), (gym, home), (home, home)]:
            add_trip(day, origin, dest)
    expected = [
        (add_trip(60, origin, hotel), dest)
        for origin, dest in [(home, work), (work, gym), (hotel, home)]
    ]
    add_trip(60, home, work, user="new")
    predictions = predict_destination(spark, tables.write(tmp_path))
    assert collect_sorted(predictions.select("activity_id", "predicted_y")) == expected


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_habit_clusters_have_low_within_cluster_variance(
    request, spark, tmp_path, data
):
    users = cluster_user_habits(
        spark, request.getfixturevalue(data), target=str(tmp_path)
    ).toPandas()
    shares = users.filter(like="share_")
    means = shares.groupby(users.cluster).mean().to_numpy()
    distances = ((shares.to_numpy()[:, np.newaxis] - means) ** 2).sum(axis=2)
    assert shares.sum(axis=1).to_numpy() == pytest.approx(1)
    assert (distances.argmin(axis=1) == users.cluster).mean() >= 0.95
    assert distances[users.index, users.cluster].mean() <= shares.var(ddof=0).sum() / 2
    centroids = np.array(collect_sorted(spark.read.parquet(f"{tmp_path}/centres")))
    assert centroids[:, 1:] == pytest.approx(means, abs=0.01)


def test_unlabeled_tracks_are_split_at_mode_transitions(spark, tmp_path):
    rng = random.Random(10)
    tables = Tables()
    labels = []
    for i in range(12):
        start, (from_mode, to_mode) = 5000 * i, rng.sample(["walk", "bike", "car"], 2)
        tables.track(
            "teacher", None, make_journey(rng, start, [(from_mode, 30), (to_mode, 30)])
        )
        labels += [
            label_line(start + 300, start + 600, to_mode),
            label_line(start, start + 300, from_mode.upper()),
        ]
    tables.labels("teacher", labels)
    tables.track("pupil", None, make_journey(rng, 0, [("walk", 70), ("wait", 60)]))
    tables.track(
        "pupil", None, make_journey(rng, 0, [("bike", 30), ("wait", 60), ("walk", 9)])
    )
    mixed_id = tables.track(
        "pupil", None, make_journey(rng, 0, [("walk", 20), ("car", 50), ("bike", 25)])
    )
    paused_id = tables.track(
        "pupil", None, make_journey(rng, 0, [("car", 20), ("wait", 40), ("car", 20)])
    )
    data_dir = tables.write(tmp_path / "data")

    columns = [
        "activity_id",
        "leg_no",
        "transportation_mode",
        "first_seq",
        "last_seq",
        "n_points",
    ]
    legs = collect_sorted(
        split_mixed_mode_tracks(spark, data_dir, target=str(tmp_path)).select(*columns)
    )
    assert legs[-4:] == [
        (mixed_id, 1, "walk", 0, 20, 21),
        (mixed_id, 2, "car", 21, 70, 50),
        (mixed_id, 3, "bike", 71, 95, 25),
        (paused_id, 1, "car", 0, 80, 81),
    ]
    saved_model = ModeChain.from_counts(spark.read.parquet(f"{tmp_path}/model"))
    banded = with_speed_bands(read_points(spark, data_dir))
    for chunk_size in (3, 20):
        assert (
            collect_sorted(
                split_into_legs(banded, saved_model, chunk_size).select(*columns)
            )
            == legs
        )


def test_all_mode_transitions_are_counted_with_large_label_input(spark, tmp_path):
    rng = random.Random(11)
    tables = Tables()
    labels = []
    for start in range(0, 60_000, 5000):
        tables.track(
            "teacher", None, make_journey(rng, start, [("walk", 30), ("car", 30)])
        )
        labels += [
            label_line(start, start + 300, "walk"),
            label_line(start + 301, start + 600, "car"),
        ]
    tables.labels("teacher", labels)
    tables.labels("trackless", [label_line(0, 1, "bus"), *[""] * 200_000])
    split_mixed_mode_tracks(
        spark, tables.write(tmp_path / "data"), target=str(tmp_path)
    )
    transitions = spark.read.parquet(f"{tmp_path}/model").where(
        "before = 'walk' AND mode = 'car'"
    )
    assert transitions.agg(F.sum("count")).first()[0] == 12


def test_leg_can_be_assigned_the_last_of_300_modes(spark):
    counts = [
        (f"mode {n:03}", f"mode {n:03}", 30 if n == 299 else 5, 400 - n)
        for n in range(300)
    ]
    chain = ModeChain.from_counts(
        frame(spark, counts, "before string, mode string, band int, count bigint")
    )
    banded = spark.range(50).selectExpr(
        "1L AS activity_id",
        "int(id) AS seq",
        "localtimestamp() AS date_time",
        "1D AS distance_km",
        "30 AS band",
    )
    assert collect_sorted(
        split_into_legs(banded, chain).select("transportation_mode")
    ) == [("mode 299",)]


def test_classifier_predicts_all_70_separable_modes(spark):
    examples = spark.range(1400).selectExpr(
        "id AS activity_id",
        "id div 20 + id % 20 / 100 AS speed",
        "string(id div 20) AS actual_mode",
    )
    rows = with_predicted_mode(examples, fit_classifier(examples, ["speed"])).toPandas()
    assert rows.predicted_mode.nunique() == 70
    assert accuracy(rows) > 0.9


def test_nearest_mode_matches_label_for_all_70_modes(spark, tmp_path):
    tables = Tables()
    for mode_no in [*range(70)] * 5:
        step_m = 10 * 1.08**mode_no
        tables.track(
            "a",
            f"mode {mode_no}",
            [Fix(10 * n, *offset_position(0, 0, n * step_m, 0)) for n in range(6)],
        )
    scored = unusual_activities(spark, tables.write(tmp_path))
    assert scored.where("nearest_mode = transportation_mode").count() == 350


def test_legs_cover_all_points_and_agree_with_stored_modes(spark, medium_data):
    activities = read_activities(spark, medium_data)
    stored = activities.select(
        "activity_id", lower("transportation_mode").alias("stored_mode")
    )
    legs = (
        split_mixed_mode_tracks(spark, medium_data)
        .join(stored, "activity_id")
        .toPandas()
    )
    activity_points = read_points(spark, medium_data).join(activities, "activity_id")
    assert legs.n_points.sum() == activity_points.count()

    labeled = legs.dropna(subset="stored_mode")
    majority_baseline = labeled.stored_mode.value_counts(normalize=True).max()
    assert (labeled.leg_no > 1).mean() < 0.05
    assert (
        labeled.transportation_mode == labeled.stored_mode
    ).mean() >= majority_baseline + 0.25


def test_mislabeled_tracks_and_gps_jumps_are_flagged(spark, tmp_path):
    rng, tables = random.Random(11), Tables()
    for mode in ["walk", "car"] * 10:
        tables.track("a", mode, make_journey(rng, 0, [(mode, 30)]))
    mislabeled_id = tables.track("a", "Walk", make_journey(rng, 0, [("car", 30)]))
    gps_jump_id = tables.track(
        "a", None, [*make_journey(rng, 0, [("walk", 30)]), Fix(310, 0, 0)]
    )
    rare_mode_id = tables.track("a", "unicycle", make_journey(rng, 0, [("bike", 30)]))
    scored = unusual_activities(spark, tables.write(tmp_path))
    anomalies = collect_sorted(
        scored.where("finding != 'usual'").select(
            "activity_id", "finding", "nearest_mode"
        )
    )
    assert anomalies[:2] == [
        (mislabeled_id, "mislabeled", "car"),
        (gps_jump_id, "faulty", "walk"),
    ]
    assert [row[:2] for row in anomalies[2:]] == [(rare_mode_id, "unfamiliar")]
