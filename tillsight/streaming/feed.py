"""Streaming source for the payment feed and the base class for jobs that consume it.

Payments may arrive months late or be resent at any time, and one bad timestamp could advance a
watermark by years. No watermark is therefore set: all keys seen so far stay on disk in Spark's
RocksDB state store, and each micro-batch passes only new payments to its job.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillsight.quality.rules import SORT_KEY, STANDARD_RULES, QualityRules
from tillsight.session import default_settings, is_local
from tillsight.sources.datasets import FEED
from tillsight.sources.readers import expect_existing
from tillsight.storage.files import Location
from tillsight.storage.keyed import KeyedTable

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults for settings the session has not configured."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # Each shuffle partition opens its own state store; the default 200 is excessive locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults


def read_feed(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files under ``input_dir`` as a stream, using the feed schema."""
    reader = spark.readStream.schema(FEED.ddl).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    with expect_existing(input_dir) as location:
        return reader.parquet(location)


def with_batch_stamp(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``batch_stamp``. Spark logs it, so retries reuse it."""
    return stream.withColumn("batch_stamp", current_timestamp())


def deduplicate_stream(stream: DataFrame, *extra_cols: str) -> DataFrame:
    """Emit each payment once, in its first micro-batch, with ``extra_cols`` from one of its rows.

    ``dropDuplicates`` would shuffle every duplicate of a payment to one task. Aggregation combines
    them before the shuffle. A payment is new if all its rows so far share one batch timestamp.
    """
    agg_exprs: list[Column] = [
        (F.min("batch_stamp") == F.max("batch_stamp")).alias("is_new")
    ]
    if extra_cols:
        agg_exprs.append(F.min(struct(*extra_cols)).alias("copy"))
    payments = with_batch_stamp(stream).groupBy(*SORT_KEY).agg(*agg_exprs)
    return payments.filter("is_new").select(
        *SORT_KEY, *(f"copy.{name}" for name in extra_cols)
    )


class FeedJob(ABC):
    """Base class for streaming feed jobs, with output and checkpoints under one directory.

    On restart, Spark retries the unfinished micro-batch with the same rows and batch ID.
    ``store`` is idempotent, so no row is lost or counted twice.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: QualityRules = STANDARD_RULES
    ):
        self.spark = spark
        self.folder = Location(spark, str(folder))
        self.rules = rules

    @abstractmethod
    def changes(self, feed: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that emits each micro-batch's changes."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch's changes. ``batch_df`` must be fully consumed, even on a retry."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def path(self, name: str) -> str:
        return (self.folder / name).path

    def table(
        self, name: str, ddl: str, key: Sequence[str], month_of: str
    ) -> KeyedTable:
        """Return a keyed table in the job's directory."""
        return KeyedTable(self.spark, self.path(name), ddl, key, month_of)

    def sinks(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        writer = self.changes(feed).writeStream.outputMode("update")
        return {"main": writer.foreachBatch(self.store)}

    def start(self, feed: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries on ``feed`` with a trigger such as ``processingTime="10 minutes"``."""
        with default_settings(self.spark, _state_store_defaults(self.spark)):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=self.path(f"_progress/{name}")
                )
                for name, sink in self.sinks(feed).items()
            ]

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Resume from the last checkpoint, process all available data, and stop."""
        queries = self.start(
            read_feed(self.spark, input_dir, files_per_batch), availableNow=True
        )
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Write recorded batches to the job's input directory, processing each before the next.

        Batches already written by an earlier replay into this directory are not written again.
        """
        input_dir = self.folder / "inbox"
        input_dir.make_folder()
        for batch_number, batch_df in enumerate(batches, start=1):
            target_dir = input_dir / f"delivery-{batch_number:05d}"
            if not target_dir.exists():
                # Write to a staging directory first so the stream never sees a partial batch.
                staging_dir = self.folder / f"_draft-{uuid4().hex}"
                FEED.conform(batch_df).write.parquet(staging_dir.path)
                staging_dir.move_to(target_dir)
            self.catch_up(input_dir.path)
        return self.result()
