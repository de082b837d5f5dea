"""Test the side outputs and physical plans of jobs."""

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from wayfold.plans.cleaning import speed_spikes
from wayfold.plans.distances import daily_distance, longest_day_by_mode, point_segments
from wayfold.plans.encounters import (
    close_point_pairs,
    close_user_count,
    contact_chain_reach,
    contact_groups,
)
from wayfold.plans.maps import area_visits, density_grid
from wayfold.plans.places import fastest_connections
from wayfold.plans.quality import invalid_activities_per_user, overlapping_activities
from wayfold.plans.timeline import global_previous_point, time_ordered_export
from wayfold.plans.users import altitude_gain_top_users
from wayfold.sources import scratch
from wayfold.sources.tables import read_points


@pytest.fixture
def plan_of(spark, tiny_data, capsys, monkeypatch):
    """Return a function that captures a job's intermediate plans followed by its final plan."""
    original_save = scratch.save
    monkeypatch.setattr(
        scratch,
        "save",
        lambda df, path: df.explain("formatted") or original_save(df, path),
    )

    def capture_plans(job):
        job(spark, tiny_data).explain("formatted")
        return capsys.readouterr().out

    return capture_plans


def test_export_is_globally_sorted_across_files(spark, small_data, tmp_path):
    exported_df = time_ordered_export(
        spark, small_data, target=str(tmp_path / "export")
    )
    files = sorted(tmp_path.rglob("*.parquet"))
    positions = [
        p for file in files for p in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1
    assert positions == list(range(1, exported_df.count() + 1))


def test_non_spike_points_are_written_unchanged(spark, awkward_data, tmp_path):
    spikes_df = speed_spikes(spark, awkward_data, target=str(tmp_path)).selectExpr(
        "point_id AS id"
    )
    expected_df = read_points(spark, awkward_data).join(spikes_df, "id", "left_anti")
    assert not spikes_df.isEmpty()
    assert_same_rows(read_points(spark, str(tmp_path)), expected_df)
    with pytest.raises(FileNotFoundError, match="no table activities"):
        daily_distance(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job",
    [
        altitude_gain_top_users,
        close_point_pairs,
        daily_distance,
        global_previous_point,
        overlapping_activities,
    ],
)
def test_plan_avoids_single_partition_nested_loops_and_python_udfs(plan_of, job):
    plan = plan_of(job)
    for forbidden in (
        "SinglePartition",
        "CartesianProduct",
        "NestedLoop",
        "Python",
        "Pandas",
    ):
        assert forbidden not in plan


def test_point_segments_uses_one_scan_and_one_shuffle(plan_of):
    plan = plan_of(point_segments)
    assert (plan.count("ReadSchema"), plan.count("hashpartitioning")) == (1, 1)


def test_gap_detection_prunes_coordinate_columns(plan_of):
    assert "struct<activity_id:bigint,seq:int,date_time:timestamp_ntz>" in plan_of(
        invalid_activities_per_user
    )


def test_area_filter_is_pushed_down_to_scan(plan_of):
    assert "GreaterThanOrEqual(lat,46.23" in plan_of(area_visits)


@pytest.mark.parametrize(
    "job",
    [
        close_point_pairs,
        close_user_count,
        density_grid,
        global_previous_point,
        longest_day_by_mode,
    ],
)
def test_trackpoints_are_scanned_once(plan_of, job):
    assert plan_of(job).count("trackpoints.parquet") == 1


def test_label_filter_precedes_window_and_aggregation_precedes_zoom_explode(plan_of):
    # Physical plans list operators in reverse execution order.
    plan = plan_of(longest_day_by_mode)
    assert plan.index("Window") < plan.index("BroadcastHashJoin LeftSemi")
    plan = plan_of(density_grid)
    assert "HashAggregate" in plan[plan.index("Generate") : plan.index("Scan parquet")]


@pytest.mark.parametrize(
    "job", [contact_groups, contact_chain_reach, fastest_connections]
)
def test_graph_jobs_avoid_python_udfs_and_nested_loop_joins(plan_of, job):
    plan = plan_of(job)
    assert not any(
        operator in plan for operator in ("Pandas", "Arrow", "Python", "NestedLoop")
    )
