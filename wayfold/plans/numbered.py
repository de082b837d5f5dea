"""Registry and runners for the twelve standard analyses, selected by number."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wayfold.plans import activities, distances, modes, quality, timeline, users
from wayfold.session import map_concurrently
from wayfold.sources.scratch import new_output_path, save

ANALYSES: dict[int, list[Callable[[SparkSession, str], DataFrame]]] = {
    1: [users.table_counts],
    2: [users.points_per_user_stats],
    3: [users.most_active_users],
    4: [modes.bus_users],
    5: [modes.mode_variety],
    6: [quality.duplicate_activities],
    7: [activities.multi_day_user_count, activities.multi_day_durations],
    8: [timeline.adjacent_close_user_count],
    9: [users.altitude_gain_top_users],
    10: [distances.longest_day_by_mode],
    11: [quality.invalid_activities_per_user],
    12: [modes.favorite_mode],
}


def run_analysis(
    spark: SparkSession, data_dir: str, number: int, target: str
) -> dict[str, DataFrame]:
    """Run one analysis, save each of its results as ``<target>/<name>.parquet`` and return them."""
    _validate_analysis_numbers([number])
    return {
        analysis.__name__: save(
            analysis(spark, data_dir), f"{target}/{analysis.__name__}.parquet"
        )
        for analysis in ANALYSES[number]
    }


def run_analysis_by_number(
    spark: SparkSession,
    data_dir: str,
    *,
    numbers: Iterable[int] = tuple(ANALYSES),
    target: str | None = None,
) -> DataFrame:
    """Run and save the given analyses (all by default) and return each result's row count."""
    numbers = sorted(set(numbers))
    _validate_analysis_numbers(numbers)
    target = target or new_output_path(spark, "analyses")
    saved_results = map_concurrently(
        spark, lambda number: run_analysis(spark, data_dir, number, target), numbers
    )
    row_counts = (
        df.agg(
            lit(name).alias("result_name"),
            lit(number).alias("analysis_no"),
            count("*").alias("n_rows"),
        )
        for number, results in zip(numbers, saved_results)
        for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, row_counts)


def _validate_analysis_numbers(numbers: list[int]) -> None:
    if not numbers or not ANALYSES.keys() >= set(numbers):
        raise ValueError(
            f"analyses are numbered {min(ANALYSES)} to {max(ANALYSES)}, not {numbers}"
        )
