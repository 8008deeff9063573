"""Named queries that apply the feed and merchant updates to stored tables.

Each takes a Spark session and a data directory. Tables are stored in ``table_dir``, which defaults
to a new subdirectory of the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.incremental.loads import split_into_batches
from tillsight.incremental.merchant_list import (
    MerchantTable,
    name_history,
    with_name_as_of,
)
from tillsight.incremental.reconcile import audit_deliveries
from tillsight.incremental.replay import SALES, replay
from tillsight.incremental.sales import SalesTable, RankingTable
from tillsight.plans.queries import NARROW_AMOUNT_RULES
from tillsight.quality.funnel import Screening
from tillsight.quality.rules import STANDARD_RULES, QualityRules
from tillsight.quality.sales import select_sales
from tillsight.sources.datasets import TRANSACTIONS
from tillsight.sources.readers import DataDirectory
from tillsight.storage.outputs import OutputDirectory
from tillsight.storage.scratch import resolve_job_folder


def merge_feed_into_sales(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Load historical sales, then merge in the feed without creating duplicates."""
    data = DataDirectory(spark, data_dir)
    sales_table = SalesTable(spark, resolve_job_folder(spark, table_dir, "sales"))
    for batch_df in [
        data.transactions,
        *split_into_batches(data.feed, "feed_id", loads),
    ]:
        sales_table.merge(batch_df)
    return sales_table.read()


def refresh_top_merchants(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Refresh the stored monthly top five merchants from the feed and return old and new ranks."""
    data = DataDirectory(spark, data_dir)
    ranking = RankingTable(
        spark, resolve_job_folder(spark, table_dir, "ranking"), data.merchants
    )
    if not ranking.table.exists():
        ranking.build(data.transactions)
    return ranking.refresh(data.transactions, data.feed)


def merchant_upsert(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Load the merchant table, apply its updates and return each final record with its origin."""
    data = DataDirectory(spark, data_dir)
    merchant_table = MerchantTable(
        spark, resolve_job_folder(spark, table_dir, "merchants")
    )
    merchant_table.start_from(data.merchants)
    for batch_df in split_into_batches(data.merchant_updates, "update_id", loads):
        merchant_table.apply(batch_df)
    return merchant_table.read().select(
        "merchant_id", "merchant_name", "update_id", "origin"
    )


def replay_quarantine(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    mistaken: QualityRules = NARROW_AMOUNT_RULES,
    corrected: QualityRules = STANDARD_RULES,
) -> DataFrame:
    """Simulate a load with wrong amount bounds, then replay the quarantine with corrected ones."""
    quarantine = OutputDirectory(
        spark, resolve_job_folder(spark, table_dir, "replay"), "csv"
    )
    sales_path = (quarantine.location / SALES).path
    transactions = DataDirectory(spark, data_dir).transactions
    with Screening(transactions, mistaken, TRANSACTIONS.columns) as screening:
        SalesTable(spark, sales_path, mistaken).merge(screening.sales())
        screening.quarantine(quarantine)
    return replay(quarantine, SalesTable(spark, sales_path, corrected))


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, already known, resent, new and late feed rows per received date."""
    data = DataDirectory(spark, data_dir)
    return audit_deliveries(data.feed, data.transactions)


def sales_with_name_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale in the feed with its merchant name as of the purchase time."""
    data = DataDirectory(spark, data_dir)
    return with_name_as_of(
        select_sales(data.feed), data.merchants, data.merchant_updates
    )


def merchant_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's names and validity periods, for interpreting historical reports."""
    data = DataDirectory(spark, data_dir)
    return name_history(data.merchants, data.merchant_updates)
