"""Named queries for the cleaning stages. Each takes a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.functions.clock import month_start
from tillsight.quality import funnel, merchants, sales
from tillsight.sources.readers import DataDirectory
from tillsight.storage.outputs import OutputDirectory
from tillsight.storage.scratch import resolve_job_folder


def quality_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count all raw rows by disposition, and write the counts and the rejected rows."""
    output = OutputDirectory(
        spark, resolve_job_folder(spark, output_dir, "funnel"), "parquet"
    )
    with funnel.Screening(DataDirectory(spark, data_dir).transactions) as screening:
        screening.quarantine(output)
    return output.publish("funnel", funnel.build_funnel_table(spark, screening.counts))


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each rejected row, unchanged, to the quarantine folder for the first rule it fails."""
    output = OutputDirectory(
        spark, resolve_job_folder(spark, output_dir, "quarantine"), "parquet"
    )
    with funnel.Screening(DataDirectory(spark, data_dir).transactions) as screening:
        return funnel.union_quarantine_folders(spark, screening.quarantine(output))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, valid, approved payments with a merchant name and a category."""
    data = DataDirectory(spark, data_dir)
    return sales.build_analysis_dataset(data.transactions, data.merchants)


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment with its ``copies`` count, guarding against duplicate loads."""
    return sales.deduplicate(DataDirectory(spark, data_dir).transactions)


def enrich_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all raw rows, including invalid ones, with a merchant name and a category."""
    data = DataDirectory(spark, data_dir)
    return sales.enrich(data.transactions, merchants.merchant_names(data.merchants))


def dedup_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one full record per merchant id, preferring one with a non-null name."""
    return merchants.deduplicate_merchants(DataDirectory(spark, data_dir).merchants)


def merchant_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate merchant ids and how many of them have conflicting names."""
    return merchants.audit_duplicate_ids(DataDirectory(spark, data_dir).merchants)


def quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dispositions by purchase month, to show when source data quality degraded."""
    month = month_start("purchase_date").alias("month_start")
    return funnel.count_dispositions(DataDirectory(spark, data_dir).transactions, month)


def merchant_export_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile names between the merchant table and its CSV export, returning mismatched ids."""
    data = DataDirectory(spark, data_dir)
    return merchants.find_name_mismatches(
        data.merchants, data.merchant_delivery.records()
    )
