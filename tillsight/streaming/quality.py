"""Streaming jobs that apply data quality rules to incoming payments."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillsight.operators.literals import literal_table
from tillsight.quality.merchants import merchant_names
from tillsight.quality.rules import (
    BUSINESS_KEY,
    DISPOSITIONS,
    SORT_KEY,
    STANDARD_RULES,
    QualityRules,
    is_approved,
    is_complete,
)
from tillsight.quality.sales import enrich
from tillsight.sources.datasets import FEED
from tillsight.storage.scratch import ScratchTable, materialize
from tillsight.storage.versioned import VersionedTable
from tillsight.streaming.feed import FeedJob, deduplicate_stream, with_batch_stamp
from tillsight.streaming.sinks import MicroBatchTable, staged_batch


class QualityFunnelJob(FeedJob):
    """Maintain running counts per disposition and quarantine rows that can never become sales.

    Denials are counted but not quarantined, since a later duplicate may be approved.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: QualityRules = STANDARD_RULES
    ):
        super().__init__(spark, folder, rules)
        count_ddl = "disposition string, row_count bigint"
        self.counts = VersionedTable(spark, self.path("counts"), count_ddl)
        reject_ddl = f"{FEED.ddl}, disposition string"
        self.quarantine = MicroBatchTable(spark, self.path("quarantine"), reject_ddl)

    def changes(self, feed: DataFrame) -> DataFrame:
        """Return the payments in each micro-batch with their current dispositions.

        Every row is also aggregated under a null payment key, whose ``arrivals`` is the running
        total of rows. Malformed rows are additionally keyed by ``feed_id``, so each one counts as
        malformed rather than as a duplicate.
        """
        malformed_id = when(~is_complete(), col("feed_id")).alias("malformed_id")
        payment_key = struct(*SORT_KEY, malformed_id)
        batch_ts = col("batch_stamp")
        approved_at = F.min(when(is_approved(), batch_ts))
        payments = (
            with_batch_stamp(feed)
            .withColumn("payment", explode(array(payment_key, lit(None))))
            .groupBy("payment")
            .agg(
                F.count("*").alias("arrivals"),
                (F.min(batch_ts) == F.max(batch_ts)).alias("is_new"),
                approved_at.isNotNull().alias("is_approved"),
                (approved_at == F.max(batch_ts)).alias("is_newly_approved"),
                F.min(when(~self.rules.is_valid(), struct(*FEED.columns))).alias(
                    "rejected"
                ),
            )
            .select("*", "payment.*")
        )
        disposition = self.rules.disposition(isnull("malformed_id"), col("is_approved"))
        return payments.withColumn(
            "disposition", when(isnotnull("payment"), disposition)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_new = col("is_new")
        disposition = col("disposition")
        metrics = {
            "arrivals": F.max("arrivals"),
            "redeemed": count_if(
                (disposition == "clean") & col("is_newly_approved") & ~is_new
            ),
            **{name: count_if(is_new & (disposition == name)) for name in DISPOSITIONS},
        }
        is_new_reject = is_new & isnotnull("payment") & isnotnull("rejected")
        with ScratchTable(batch_df, keep=is_new_reject, **metrics) as staged:
            if staged.metrics["arrivals"] and not self.counts.has_batch(batch_id):
                self.quarantine.append(
                    staged.rows.select("rejected.*", "disposition"), batch_id
                )
                self.counts.replace(
                    self._counts_after(staged.metrics), batch_id=batch_id
                )

    def _counts_after(self, metrics: Mapping[str, int]) -> DataFrame:
        """Return disposition counts updated for new payments and denials that are now approved."""
        counts = {
            name: count + metrics[name] for name, count in self.result().collect()
        }
        counts["clean"] += metrics["redeemed"]
        counts["denied"] -= metrics["redeemed"]
        # Any input rows not yet accounted for are duplicates.
        counts["duplicate"] += metrics["arrivals"] - sum(counts.values())
        return literal_table(self.spark, list(counts.items()), self.counts.ddl)

    def result(self) -> DataFrame:
        if self.counts.exists():
            return self.counts.read()
        return literal_table(
            self.spark, [(name, 0) for name in DISPOSITIONS], self.counts.ddl
        )


class CleanSalesJob(FeedJob):
    """Append each valid, approved sale to a table exactly once, enriched with its merchant name.

    Rows are validated before deduplication, so a rejected row never suppresses a later valid one.
    """

    DETAILS = ("feed_id", "state_id", "category")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merchants: DataFrame,
        rules: QualityRules = STANDARD_RULES,
    ):
        super().__init__(spark, folder, rules)
        self.names = materialize(merchant_names(merchants))
        types = {**FEED.types, "merchant": "string"}
        columns = (*BUSINESS_KEY, "merchant", *self.DETAILS)
        ddl = ", ".join(f"{name} {types[name]}" for name in columns)
        self.sales = MicroBatchTable(spark, self.path("clean_sales"), ddl)

    def changes(self, feed: DataFrame) -> DataFrame:
        return deduplicate_stream(feed.filter(self.rules.is_sale()), *self.DETAILS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged_batch(self.spark, batch_df, "purchase_date") as (sales, _):
            self.sales.append(enrich(sales, self.names), batch_id)

    def result(self) -> DataFrame:
        return self.sales.read()
