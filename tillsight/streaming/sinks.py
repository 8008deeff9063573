"""Idempotent micro-batch sinks that produce the same result when a batch is retried."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from tillsight.analytics.tally import roll_up
from tillsight.functions.clock import month_start
from tillsight.operators.literals import literal_table
from tillsight.storage.files import Location
from tillsight.storage.keyed import KeyedTable
from tillsight.storage.scratch import ScratchTable


@contextmanager
def staged_batch(
    spark: SparkSession, batch: DataFrame, time: str
) -> Iterator[tuple[DataFrame, list[date]]]:
    """Materialize a micro-batch and yield its rows and the distinct months of the ``time`` column.

    The rows are read back through ``spark`` because adaptive query execution is disabled in a
    stateful stream's own session.
    """
    with ScratchTable(
        batch, months=collect_set(month_start(time).cast("string"))
    ) as table:
        months = sorted(map(date.fromisoformat, table.metrics["months"]))
        yield spark.read.schema(table.rows.schema).parquet(table.path), months


def upsert_aggregates(
    table: KeyedTable, increments: DataFrame, months: Collection[date], batch_id: int
) -> None:
    """Idempotently add a micro-batch's aggregates to ``table``, writing only changed rows."""

    def add_increments(existing_df: DataFrame) -> DataFrame:
        return roll_up(existing_df.union(increments.select(*table.columns)), *table.key)

    table.update(increments.select(*table.key), add_increments, months, batch_id)


class MicroBatchTable:
    """An append-only Parquet table with one partition per micro-batch, overwritten on retry."""

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self.spark = spark
        self.location = Location(spark, path)
        self.ddl = ddl
        self.columns = StructType.fromDDL(ddl).names

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_dir = self.location / f"batch={batch_id}"
        batch_df.select(*self.columns).write.parquet(
            partition_dir.path, mode="overwrite"
        )

    def read(self) -> DataFrame:
        if not self.location.exists():
            return literal_table(self.spark, [], self.ddl)
        return (
            self.spark.read.schema(self.ddl)
            .parquet(self.location.path)
            .select(*self.columns)
        )
