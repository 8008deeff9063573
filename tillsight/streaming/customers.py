"""Streaming jobs for per-customer activity: denial bursts and shopping trips.

Both jobs maintain an aggregate table with one row per merchant alongside their output. Distinct
merchant counts then become row counts, avoiding an unbounded per-customer set in task memory.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, window

from tillsight.analytics.tally import to_sales_aggregate, roll_up
from tillsight.functions.clock import HOUR, near_months, collect_distinct_months
from tillsight.functions.money import money_sum
from tillsight.operators.timeline import with_session
from tillsight.quality.rules import STANDARD_RULES, QualityRules, is_approved
from tillsight.storage.scratch import ScratchTable
from tillsight.streaming.feed import FeedJob, deduplicate_stream
from tillsight.streaming.sinks import upsert_aggregates, staged_batch

PER_MERCHANT_DDL = "merchant_id string, revenue double, sales_count bigint"


class DenialBurstsJob(FeedJob):
    """Emit one alert per customer and sliding ten-minute window with ``threshold`` or more denials."""

    WINDOW = ("customer_id", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: QualityRules = STANDARD_RULES,
        threshold: int = 3,
    ):
        super().__init__(spark, folder, rules)
        self.threshold = threshold
        window_ddl = "customer_id string, window_start timestamp_ntz"
        alert_ddl = "denials bigint, merchant_count bigint, denied_amount double"
        key = [*self.WINDOW, "merchant_id"]
        self.denials = self.table(
            "denials", f"{window_ddl}, {PER_MERCHANT_DDL}", key, "window_start"
        )
        self.alerts = self.table(
            "alerts", f"{window_ddl}, {alert_ddl}", self.WINDOW, "window_start"
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        is_denial = self.rules.is_valid() & ~is_approved() & isnotnull("customer_id")
        return deduplicate_stream(feed.filter(is_denial))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        windows = window("purchase_date", "10 minutes", "5 minutes")
        increments = to_sales_aggregate(batch_df).select(
            "customer_id",
            windows["start"].alias("window_start"),
            "merchant_id",
            "revenue",
            "sales_count",
        )
        with staged_batch(self.spark, increments, "window_start") as (
            staged_df,
            months,
        ):
            if months:
                upsert_aggregates(self.denials, staged_df, months, batch_id)
                self._raise_alerts(staged_df.select(*self.WINDOW), months, batch_id)

    def _raise_alerts(
        self, window_keys: DataFrame, months: list[date], batch_id: int
    ) -> None:
        bursts = (
            self.denials.matching(window_keys, months)
            .groupBy(*self.WINDOW)
            .agg(
                F.sum("sales_count").alias("denials"),
                count("*").alias("merchant_count"),
                money_sum("revenue").alias("denied_amount"),
            )
            .filter(col("denials") >= self.threshold)
        )
        self.alerts.update(window_keys, lambda _: bursts, months, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class ShoppingTripsJob(FeedJob):
    """Sessionize each customer's sales into trips, split by inactivity longer than ``gap``.

    Each new sale starts as its own trip and is merged with adjacent stored trips, so a late sale
    can extend a trip or merge two. Spark's session windows would require a watermark for this.
    """

    TRIP = ("customer_id", "trip_start", "trip_end")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: QualityRules = STANDARD_RULES,
        gap: timedelta = HOUR,
    ):
        super().__init__(spark, folder, rules)
        self.gap = gap
        trip_ddl = (
            "customer_id string, trip_start timestamp_ntz, trip_end timestamp_ntz"
        )
        totals_ddl = "sales_count bigint, merchant_count bigint, spend double"
        key = [*self.TRIP, "merchant_id"]
        self.stops = self.table(
            "stops", f"{trip_ddl}, {PER_MERCHANT_DDL}", key, "trip_start"
        )
        self.trips = self.table(
            "trips", f"{trip_ddl}, {totals_ddl}", self.TRIP, "trip_start"
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        return deduplicate_stream(
            feed.filter(self.rules.is_sale() & isnotnull("customer_id"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = to_sales_aggregate(batch_df).select(
            "customer_id",
            col("purchase_date").alias("trip_start"),
            col("purchase_date").alias("trip_end"),
            "merchant_id",
            "revenue",
            "sales_count",
        )
        with staged_batch(self.spark, increments, "trip_start") as (
            new_stops,
            sale_months,
        ):
            if sale_months and not self.stops.has_batch(batch_id):
                self._add_stops(new_stops, self._months_in_reach(sale_months), batch_id)

    def _add_stops(
        self, new_stops: DataFrame, months: list[date], batch_id: int
    ) -> None:
        """Recompute trips for customers with new stops and write those that changed."""
        customer_keys = new_stops.select("customer_id")
        combined_stops = self.stops.matching(customer_keys, months).unionByName(
            new_stops
        )
        with ScratchTable(self._merge(combined_stops)) as merged_stops:
            trips = merged_stops.rows.groupBy(*self.TRIP).agg(
                F.sum("sales_count").alias("sales_count"),
                count("*").alias("merchant_count"),
                money_sum("revenue").alias("spend"),
            )
            # Commit stops last so a retry after a partial write starts from the same state.
            self.trips.update(customer_keys, lambda _: trips, months, batch_id)
            self.stops.update(
                customer_keys, lambda _: merged_stops.rows, months, batch_id
            )

    def _months_in_reach(self, sale_months: list[date]) -> list[date]:
        """Return ``sale_months`` plus the start months of stored trips within ``gap`` of them."""
        is_near = near_months("trip_start", "trip_end", sale_months, self.gap)
        trip_months = collect_distinct_months(
            self.stops.read().filter(is_near), "trip_start"
        )
        return sorted({*sale_months, *trip_months})

    def _merge(self, stops: DataFrame) -> DataFrame:
        sessionized = with_session(
            stops, ["customer_id"], "trip_start", "trip_end", self.gap
        )
        sessionized = sessionized.withColumns(
            {"trip_start": col("session_start"), "trip_end": col("session_end")}
        )
        return roll_up(sessionized, *self.TRIP, "merchant_id")

    def result(self) -> DataFrame:
        return self.trips.read()
