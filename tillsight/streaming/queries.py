"""Named queries that replay the recorded feed through a streaming job and return its output.

Each takes a session and a data directory. The job is stopped and resumed between batches. It
writes to ``job_dir``, which defaults to a new subdirectory of the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.incremental.loads import split_into_batches
from tillsight.sources.readers import DataDirectory
from tillsight.storage.scratch import resolve_job_folder
from tillsight.streaming.customers import DenialBurstsJob, ShoppingTripsJob
from tillsight.streaming.feed import FeedJob
from tillsight.streaming.quality import CleanSalesJob, QualityFunnelJob
from tillsight.streaming.revenue import HourlyRevenueJob, TopMerchantsJob

DELIVERIES = 3


def _replay(job: FeedJob, data_dir: str) -> DataFrame:
    feed = DataDirectory(job.spark, data_dir).feed
    return job.replay(split_into_batches(feed, "feed_id", DELIVERIES))


def stream_quality_funnel(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Maintain a running row count for each data quality disposition."""
    return _replay(
        QualityFunnelJob(spark, resolve_job_folder(spark, job_dir, "funnel")), data_dir
    )


def stream_clean_sales(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Append each valid, approved sale to a table exactly once, with its merchant name."""
    merchants = DataDirectory(spark, data_dir).merchants
    return _replay(
        CleanSalesJob(spark, resolve_job_folder(spark, job_dir, "sales"), merchants),
        data_dir,
    )


def stream_hourly_city_revenue(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue by city and hour, excluding rows that arrive more than a day late."""
    return _replay(
        HourlyRevenueJob(spark, resolve_job_folder(spark, job_dir, "hourly")), data_dir
    )


def stream_top_merchants(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Maintain the top five merchants per month and city as sales arrive."""
    merchants = DataDirectory(spark, data_dir).merchants
    return _replay(
        TopMerchantsJob(spark, resolve_job_folder(spark, job_dir, "top"), merchants),
        data_dir,
    )


def stream_denial_bursts(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a customer has three or more denials within a ten-minute window."""
    return _replay(
        DenialBurstsJob(spark, resolve_job_folder(spark, job_dir, "bursts")), data_dir
    )


def stream_shopping_trips(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's purchases into trips, with merchant counts and total spend."""
    return _replay(
        ShoppingTripsJob(spark, resolve_job_folder(spark, job_dir, "trips")), data_dir
    )
