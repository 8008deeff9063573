"""Incrementally maintained tables for sales and the monthly merchant ranking."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tillsight.analytics.questions import MONTH_CITY_KEY, rank_merchants, format_ranking
from tillsight.analytics.tally import aggregate_by_merchant, roll_up, aggregate_sales
from tillsight.functions.clock import in_months, month_start, collect_distinct_months
from tillsight.quality.merchants import merchant_names
from tillsight.quality.rules import SORT_KEY, STANDARD_RULES, QualityRules
from tillsight.quality.sales import distinct_sales
from tillsight.sources.datasets import TRANSACTIONS
from tillsight.storage.keyed import KeyedTable
from tillsight.storage.scratch import materialize
from tillsight.storage.versioned import VersionedTable

TOTALS_DDL = (
    "month_start date, city_id int, merchant string, revenue double, sales_count bigint"
)
RANKING_DDL = f"{TOTALS_DDL}, position int"
# An initial load spanning more months than this is repartitioned by month to avoid small files.
MAX_FILES_PER_TASK = 36


class SalesTable:
    """A table with one row per sale, partitioned by purchase month.

    The purchase time is part of the business key, so duplicates share a partition and a batch only
    affects the months it has sales in. Deduplication keeps the preferred record regardless of
    arrival time, making merges order-independent and idempotent. A merge writes only sales that
    are new or supersede a stored record.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: QualityRules = STANDARD_RULES
    ):
        self.table = KeyedTable(
            spark, path, TRANSACTIONS.ddl, SORT_KEY, month_of="purchase_date"
        )
        self.rules = rules

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert the valid sales from a raw batch, creating the table on the first load."""
        incoming_df = TRANSACTIONS.conform(batch_df).filter(self.rules.is_sale())
        if self.table.exists():
            self._revise(
                incoming_df,
                lambda df: distinct_sales(df.union(incoming_df), self.rules),
            )
        else:
            self._create(incoming_df)

    def withdraw(self, sales: DataFrame) -> None:
        """Delete the stored rows whose business keys appear in ``sales``."""
        self._revise(sales, lambda df: df.limit(0))

    def read(self) -> DataFrame:
        return self.table.read()

    def unacceptable(self) -> DataFrame:
        """Return the stored sales that fail the current quality rules."""
        return self.read().filter(~self.rules.is_sale())

    def _create(self, incoming_df: DataFrame) -> None:
        """Create the table, skipping full-row deduplication if all key hashes are unique."""
        month = month_start("purchase_date").alias("month")
        hashes_df = incoming_df.groupBy(month, xxhash64(*SORT_KEY)).count()
        month_count, has_duplicate_hashes = hashes_df.selectExpr(
            "count(DISTINCT month)", "any(count > 1)"
        ).first()
        sales = (
            distinct_sales(incoming_df, self.rules)
            if has_duplicate_hashes
            else incoming_df
        )
        self.table.base.replace(
            sales, batch_id=0, gather_months=month_count > MAX_FILES_PER_TASK
        )

    def _revise(
        self, df: DataFrame, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        months = (
            collect_distinct_months(df, "purchase_date")
            if self.table.exists()
            else None
        )
        if months != []:
            self.table.update(df.select(*SORT_KEY), update_fn, months)


class RankingTable:
    """A table of the top five merchants per month and city, partitioned by month."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merchants: DataFrame,
        rules: QualityRules = STANDARD_RULES,
    ):
        self.table = VersionedTable(spark, path, RANKING_DDL, month_of="month_start")
        self.names = materialize(merchant_names(merchants))
        self.rules = rules

    def _totals(self, transactions: DataFrame) -> DataFrame:
        sales_agg_df = aggregate_sales(transactions, rules=self.rules)
        merchant_agg_df = aggregate_by_merchant(
            sales_agg_df, self.names, *MONTH_CITY_KEY
        )
        return roll_up(merchant_agg_df, *MONTH_CITY_KEY, "merchant")

    def build(self, transactions: DataFrame) -> None:
        """Rebuild the ranking for all months."""
        self.table.replace(rank_merchants(self._totals(transactions)))

    def refresh(self, history: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Re-rank the months with sales in ``batch_df``, reading only those from ``history``.

        Returns every merchant in the old or new top five, with both ranks and its new totals. Old
        ranks for the affected months are recomputed from ``history``, so the refresh is idempotent.
        """
        incoming_df = TRANSACTIONS.conform(batch_df).filter(self.rules.is_sale())
        months = collect_distinct_months(incoming_df, "purchase_date")
        affected_df = TRANSACTIONS.conform(history).filter(
            in_months("purchase_date", months)
        )
        totals_df = materialize(self._totals(affected_df.unionByName(incoming_df)))

        unaffected_df = self.table.read().filter(~in_months("month_start", months))
        before_df = unaffected_df.unionByName(rank_merchants(self._totals(affected_df)))
        self.table.replace(rank_merchants(totals_df), months)
        return _diff_rankings(before_df, self.table.read(), totals_df)


def _diff_rankings(
    before_df: DataFrame, after_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Compare two rankings. ``totals_df`` supplies the metrics for merchants that dropped out."""
    join_keys = [*MONTH_CITY_KEY, "merchant"]
    old_ranks_df = before_df.select(*join_keys, col("position").alias("old_rank"))
    ranked_df = after_df.withColumnRenamed("position", "new_rank").join(
        old_ranks_df, join_keys, "left"
    )
    dropped_df = old_ranks_df.join(after_df, join_keys, "left_anti").join(
        totals_df, join_keys
    )
    diff_df = ranked_df.unionByName(dropped_df, allowMissingColumns=True)
    return format_ranking(diff_df, "old_rank", "new_rank")
