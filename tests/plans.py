"""Test helpers for inspecting DataFrame physical plans and execution metrics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

UNSCALABLE_STEPS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert not [operator for operator in UNSCALABLE_STEPS if operator in plan], plan


@contextmanager
def checking_writes() -> Iterator[None]:
    """Assert each plan is scalable before writing, since a table read back shows only a scan."""
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        assert_scalable_plan(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield


def shuffle_sizes(df: DataFrame) -> list[list[int]]:
    """Execute the plan and return the partition sizes in bytes for each shuffle."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    sizes = []
    nodes = [execution.executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage":
            sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return sizes


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the stage metrics for all Spark jobs it triggers."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    # Spark evicts skipped stages from the status store early, so they may be missing.
    retained_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id).isDefined()
    ]
    return [sc.statusStore().lastStageAttempt(stage_id) for stage_id in retained_ids]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
