"""Tests for Spark session configuration and concurrent execution."""

from threading import Barrier

import pytest

from tests.plans import configured
from tillsight.session import (
    broadcast_threshold,
    map_concurrently,
    default_settings,
    run_concurrently,
)


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("700", 700), ("700b", 700), ("2k", 2048), ("1GB", 2**30)],
)
def test_broadcast_threshold_parses_size_units(spark, setting, limit):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert broadcast_threshold(spark) == limit


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    retention_key = "spark.sql.streaming.minBatchesToRetain"
    original_conf = spark.conf.getAll
    with default_settings(spark, {partitions_key: "99", retention_key: "7"}):
        assert (spark.conf.get(partitions_key), spark.conf.get(retention_key)) == (
            original_conf[partitions_key],
            "7",
        )
    assert spark.conf.getAll == original_conf


def test_steps_run_concurrently_and_inherit_job_tags(spark):
    barrier = Barrier(3, timeout=60)

    def get_tags_after_barrier(_: str) -> set[str]:
        barrier.wait()
        return set(spark.sparkContext.getJobTags())

    spark.sparkContext.addJobTag("nightly")
    try:
        assert map_concurrently(spark, get_tags_after_barrier, "abc") == dict.fromkeys(
            "abc", {"nightly"}
        )
    finally:
        spark.sparkContext.removeJobTag("nightly")


def test_step_exception_is_raised_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
