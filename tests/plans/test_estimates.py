"""Test that approximate jobs stay within their documented error bounds."""

import math

from tests.compare import run_sql
from tests.rows import Fix, Tables, collect_sorted
from wayfold.expected import expected_sql
from wayfold.plans.distances import approx_speed_quantiles
from wayfold.plans.maps import approx_cell_visitors, estimate_visitors_between
from wayfold.plans.routes import approx_similar_routes


def exact_rows(query_name, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(expected_sql(query_name), data_dir).to_pylist()
    ]


def test_visitor_estimates_are_within_tolerance_and_merge_across_months(
    spark, medium_data, tmp_path
):
    target = str(tmp_path / "summaries")
    estimates = {
        row[:3]: row[3:]
        for row in approx_cell_visitors(spark, medium_data, target=target).collect()
    }
    exact = {row[:3]: row[3:] for row in exact_rows("cell_visitors", medium_data)}
    assert estimates.keys() == exact.keys()
    for key, (n_points, *distinct_counts) in exact.items():
        assert estimates[key][0] == n_points
        assert all(
            abs(estimate - n) <= max(0.05 * n, 2)
            for estimate, n in zip(estimates[key][1:], distinct_counts)
        )

    months = sorted({month for *_, month in exact if month})
    for first_month, last_month, row_month in [
        (months[1], months[1], months[1]),
        (months[0], months[-1], None),
    ]:
        merged = estimate_visitors_between(
            spark.read.parquet(target), first_month, last_month
        ).collect()
        assert {(*row[:2], row_month): row[2:] for row in merged} == {
            key: value for key, value in estimates.items() if key[2] == row_month
        }


def test_speed_quantiles_are_within_rank_error_bounds(spark, medium_data):
    speeds = dict(exact_rows("sorted_speeds", medium_data))
    rows = approx_speed_quantiles(spark, medium_data).collect()
    assert {row[:2] for row in rows} == {
        (mode, len(values)) for mode, values in speeds.items()
    }
    for mode, n, *estimates in rows:
        for q, estimate in zip([0.5, 0.9, 0.99], estimates):
            low = max(math.floor((q - 0.002) * n), 1)
            high = math.ceil((q + 0.002) * n)
            assert (
                speeds[mode][low - 1] - 1e-6
                <= estimate
                <= speeds[mode][high - 1] + 1e-6
            )


def test_similar_routes_have_no_false_positives_and_high_recall(spark, medium_data):
    exact = set(exact_rows("similar_routes", medium_data))
    actual = collect_sorted(approx_similar_routes(spark, medium_data))
    false_negatives = exact - set(actual)
    assert len(set(actual)) == len(actual)
    assert exact.issuperset(actual)
    assert all(jaccard < 1 for *_, jaccard in false_negatives)
    assert len(false_negatives) <= 0.02 * sum(jaccard < 1 for *_, jaccard in exact)


def test_similar_routes_include_threshold_matches_and_duplicates(spark, tmp_path):
    tables = Tables()
    for cells in [
        range(-6, 6),
        range(5, -7, -1),
        range(-3, 9),
        range(-10, 2),
        range(9),
        range(9),
    ]:
        tables.track("a", None, [Fix(0, 0, (cell + 0.5) / 1000) for cell in cells])
    assert collect_sorted(approx_similar_routes(spark, tables.write(tmp_path))) == [
        (1, 2, 1),
        (1, 3, 0.6),
        (2, 3, 0.6),
    ]
