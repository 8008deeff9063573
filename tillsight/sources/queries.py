"""Named queries that load and validate CSV files. Each takes a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.datasets import MERCHANTS
from tillsight.sources.readers import DataDirectory, read_dataset
from tillsight.storage.outputs import OutputDirectory
from tillsight.storage.scratch import resolve_job_folder


def read_merchants_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the merchant CSV files with the declared schema, preserving merchant names."""
    return DataDirectory(spark, data_dir).merchant_delivery.records()


def read_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction CSV files with the declared schema. Unparseable values become null."""
    return DataDirectory(spark, data_dir).transaction_delivery.records()


def input_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each input file, including any rejection reason."""
    data = DataDirectory(spark, data_dir)
    return data.transaction_delivery.verdicts().unionByName(
        data.merchant_delivery.verdicts()
    )


def merchants_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the merchants table to CSV and read it back."""
    output = OutputDirectory(
        spark, resolve_job_folder(spark, output_dir, "merchant-export"), "csv"
    )
    output.write("merchants.csv", DataDirectory(spark, data_dir).merchants)
    return read_dataset(spark, (output.location / "merchants.csv").path, MERCHANTS)


def csv_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed lines and unparseable values per accepted file, for the data provider."""
    data = DataDirectory(spark, data_dir)
    return data.transaction_delivery.damage().unionByName(
        data.merchant_delivery.damage()
    )
