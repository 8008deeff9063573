"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table cuts lineage like ``checkpoint()`` and outlives any executor. It also hands the
optimizer a true size, so later joins broadcast it only if it really is small.
"""

import tempfile
from functools import cache
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillsight.session import is_local
from tillsight.storage.files import Location, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> Location:
    """Return the shared checkpoint directory. Only local sessions fall back to a temporary one."""
    if (
        path := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return Location(spark, path)
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _local_folder(spark)


@cache
def _local_folder(spark: SparkSession) -> Location:
    return ManagedFolder(
        Location(spark, f"file://{tempfile.gettempdir()}"), "tillsight"
    ).location


def resolve_job_folder(spark: SparkSession, job_dir: str | None, prefix: str) -> str:
    """Return ``job_dir`` if given, otherwise a unique output path in the shared directory."""
    return (
        str(job_dir)
        if job_dir
        else (shared_folder(spark) / f"{prefix}-{uuid4().hex}").path
    )


class ScratchTable:
    """A DataFrame materialized as a temporary table in the shared directory.

    ``rows`` reads the table back. ``metrics`` holds the value of each aggregate passed by keyword.
    Metrics are observed during the write, so they need no extra scan, and they cover all input rows
    before the ``keep`` filter is applied. The table is deleted on exit from a ``with`` block, on
    ``discard``, or at the latest when the application ends.
    """

    def __init__(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        keep: Column | None = None,
        **metrics: Column,
    ):
        spark = rows.sparkSession
        self._folder = ManagedFolder(shared_folder(spark), "scratch")
        self.path = self._folder.location.path

        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(m.alias(name) for name, m in metrics.items())
            )
        if keep is not None:
            rows = rows.filter(keep)
        rows.write.parquet(self.path, mode="append", partitionBy=partition_by)
        self.metrics = observation.get if metrics else {}
        self.rows = spark.read.schema(rows.schema).parquet(self.path)

    def retain(self) -> None:
        """Keep the table at ``path`` when the application ends."""
        self._folder.retain()

    def discard(self) -> None:
        """Delete the table immediately; ``rows`` can no longer be read."""
        self._folder.discard()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table so they can be reused without recomputation."""
    return ScratchTable(rows).rows


def materialize_small(rows: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """Like ``materialize``, but keep the result in memory if it has at most ``most_rows`` rows."""
    head = rows.limit(most_rows + 1).toArrow()
    if head.num_rows > most_rows:
        return materialize(rows)
    return rows.sparkSession.createDataFrame(head, rows.schema).coalesce(1)
