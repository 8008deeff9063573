"""Streaming revenue aggregates. Late-arriving sales update the period in which they occurred."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillsight.analytics.questions import MONTH_CITY_KEY, rank_merchants, format_ranking
from tillsight.analytics.tally import to_sales_aggregate, roll_up
from tillsight.functions.clock import hour_start
from tillsight.incremental.reconcile import is_late
from tillsight.incremental.sales import RANKING_DDL, TOTALS_DDL
from tillsight.quality.merchants import merchant_names, with_merchant_name
from tillsight.quality.rules import STANDARD_RULES, QualityRules
from tillsight.storage.scratch import materialize
from tillsight.streaming.feed import FeedJob, deduplicate_stream
from tillsight.streaming.sinks import upsert_aggregates, staged_batch


class HourlyRevenueJob(FeedJob):
    """Aggregate revenue by city and hour, routing rows over a day late to ``late_rows``."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: QualityRules = STANDARD_RULES
    ):
        super().__init__(spark, folder, rules)
        ddl = (
            "hour_start timestamp_ntz, city_id int, revenue double, sales_count bigint"
        )
        self.hours = self.table(
            "hourly_revenue", ddl, ["hour_start", "city_id"], "hour_start"
        )

    def sinks(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        late_sink = feed.filter(is_late()).writeStream.format("parquet")
        return super().sinks(feed) | {
            "late_rows": late_sink.option("path", self.path("late_rows"))
        }

    def changes(self, feed: DataFrame) -> DataFrame:
        return deduplicate_stream(feed.filter(self.rules.is_sale() & ~is_late()))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = to_sales_aggregate(batch_df).withColumn(
            "hour_start", hour_start("purchase_date")
        )
        increments = roll_up(sales, "hour_start", "city_id")
        with staged_batch(self.spark, increments, "hour_start") as (staged_df, months):
            if months:
                upsert_aggregates(self.hours, staged_df, months, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class TopMerchantsJob(FeedJob):
    """Maintain the top five merchants per month and city.

    Totals are stored for all merchants, since any of them may later enter the top five. Each
    micro-batch re-ranks only the months and cities in which it has sales.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merchants: DataFrame,
        rules: QualityRules = STANDARD_RULES,
    ):
        super().__init__(spark, folder, rules)
        self.names = materialize(merchant_names(merchants))
        totals_key, ranking_key = (
            [*MONTH_CITY_KEY, column] for column in ("merchant", "position")
        )
        self.totals = self.table("totals", TOTALS_DDL, totals_key, "month_start")
        self.ranking = self.table("ranking", RANKING_DDL, ranking_key, "month_start")

    def changes(self, feed: DataFrame) -> DataFrame:
        return deduplicate_stream(feed.filter(self.rules.is_sale()))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = roll_up(
            to_sales_aggregate(batch_df), *MONTH_CITY_KEY, "merchant_id"
        )
        with staged_batch(self.spark, increments, "month_start") as (staged_df, months):
            if months:
                upsert_aggregates(
                    self.totals,
                    with_merchant_name(staged_df, self.names),
                    months,
                    batch_id,
                )
                month_city_keys = staged_df.select(*MONTH_CITY_KEY)
                top_merchants = rank_merchants(
                    self.totals.matching(month_city_keys, months)
                )
                self.ranking.update(
                    month_city_keys, lambda _: top_merchants, months, batch_id
                )

    def result(self) -> DataFrame:
        return format_ranking(self.ranking.read(), "position")
