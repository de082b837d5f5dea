"""Helpers for inspecting Spark's executed plans, SQL metrics and shuffle record counts."""

import contextlib
import uuid
from collections.abc import Callable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def final_plan(executed_df: DataFrame) -> str:
    """Return the final physical plan of a DataFrame that has already been collected."""
    return _executed_plan(executed_df).toString().split("== Initial Plan ==")[0]


def sum_plan_metric(executed_df: DataFrame, node_prefix: str, metric_name: str) -> int:
    """Sum a metric over the executed plan's nodes whose names start with ``node_prefix``."""
    nodes = (
        node
        for node in _walk_plan(_executed_plan(executed_df))
        if node.nodeName().startswith(node_prefix)
    )
    metrics = (node.metrics().get(metric_name) for node in nodes)
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


@contextlib.contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that counts shuffle and output records written in the ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def count_written_records() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        tracked_stage_ids = filter(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        stages = map(status_store.lastStageAttempt, tracked_stage_ids)
        return sum(
            stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages
        )

    sc.setJobGroup(job_group, "counted")
    try:
        yield count_written_records
    finally:
        sc._jsc.clearJobGroup()


def _executed_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().executedPlan()


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
