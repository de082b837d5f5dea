"""Test per-tick clustering for shuffle volume and consistent results on skewed ticks."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.measuring import shuffled_rows
from tests.rows import at, frame, collect_sorted
from wayfold.operators import convoys
from wayfold.operators.proximity import DEFAULT_CONTACT_THRESHOLDS


def cluster_fixes(spark, fixes):
    schema = (
        "activity_id bigint, seq int, lat double, lon double, date_time timestamp_ntz"
    )
    activity_users = spark.range(50).select(
        col("id").alias("activity_id"), F.hex("id").alias("user_id")
    )
    return convoys.clusters_at_ticks(
        frame(spark, fixes, schema), activity_users, DEFAULT_CONTACT_THRESHOLDS
    )


def test_grid_cells_along_fast_segments_are_not_shuffled(spark):
    fixes = [
        (track, seq, 10 + 0.02 * seq, 20 + 0.0002 * track, at(30 * seq))
        for track in range(8)
        for seq in range(40)
    ]
    with shuffled_rows(spark) as count_shuffled:
        sizes = cluster_fixes(spark, fixes).groupBy("cluster").count().collect()
        assert [size for _, size in sizes] == [8] * 40
        assert count_shuffled() < 80 * len(fixes)


def test_skewed_tick_clustering_matches_in_task_clustering(spark, monkeypatch):
    session = spark.newSession()
    rng = random.Random(5)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    starts = [
        (60 + rng.uniform(0, 0.01), 179.99 + rng.uniform(0, 0.02)) for _ in range(40)
    ]
    fixes = [
        (
            track,
            seq,
            lat + rng.uniform(0, 0.0005),
            (lon + 180) % 360 - 180,
            at(20 * seq),
        )
        for track, (lat, lon) in enumerate(starts)
        for seq in range(3 + track // 4)
    ]
    baseline_df = cluster_fixes(session, fixes)
    assert 20 < baseline_df.select("cluster").distinct().count() < baseline_df.count()
    monkeypatch.setattr(convoys, "MAX_STEPS_IN_A_TASK", 60)
    assert collect_sorted(cluster_fixes(session, fixes)) == collect_sorted(baseline_df)
