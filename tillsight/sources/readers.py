"""Readers that infer the file format from the path's extension."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.sources.datasets import (
    FEED,
    INSTALLMENT_TERMS,
    LINE_ARCHIVE,
    MERCHANT_UPDATES,
    MERCHANTS,
    STORE_CARD,
    TRANSACTIONS,
    Dataset,
)
from tillsight.sources.deliveries import Delivery

INPUT_FORMATS = ("csv", "parquet")


def input_format(path: str) -> str:
    """Return ``csv`` or ``parquet`` based on the file or directory extension."""
    suffix = PurePosixPath(path).suffix.removeprefix(".")
    if suffix not in INPUT_FORMATS:
        raise ValueError(
            f"Unsupported file format: {path} ends in neither .csv nor .parquet"
        )
    return suffix


@contextmanager
def expect_existing(path: str) -> Iterator[str]:
    """Convert Spark's ``PATH_NOT_FOUND`` error to ``FileNotFoundError``.

    Path resolution is left to Spark so that globs and all supported file systems work.
    """
    try:
        yield str(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No dataset at {path}") from error
        raise


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table, or a CSV table with a header (as strings unless a schema is given)."""
    file_format = input_format(path)
    with expect_existing(path) as location:
        if file_format == "parquet":
            return spark.read.parquet(location)
        return spark.read.csv(
            location, schema, header=True, escape='"', enforceSchema=False
        )


def read_dataset(
    spark: SparkSession, path: str, dataset: Dataset, zone: str = "UTC"
) -> DataFrame:
    """Read a dataset with its declared schema, raising if the path or a required column is missing.

    ``path`` can be a Parquet table, a CSV file, a directory or glob of CSV files, or a Parquet line
    archive. CSV input raises an error if every file is rejected. An archive retains everything ever
    delivered, so its rejected files are only logged, even if no valid file remains. Timezone-aware
    Parquet timestamps are converted to local time in ``zone``.
    """
    file_format = input_format(path)
    with expect_existing(path) as location:
        if file_format == "csv":
            delivery = Delivery.from_files(spark, location, dataset).require_readable()
        elif set((raw_df := spark.read.parquet(location)).columns) == set(
            LINE_ARCHIVE.columns
        ):
            delivery = Delivery.from_archive(raw_df, dataset)
        else:
            return dataset.conform(raw_df, zone)
    return delivery.records().drop("file_name")


class DataDirectory:
    """A directory of input tables, each stored as ``<name>.parquet``."""

    TRANSACTION_LINES = "transaction_csv_lines"
    MERCHANT_LINES = "merchant_csv_lines"

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, dataset: Dataset) -> DataFrame:
        return read_dataset(self.spark, self.path(dataset.name), dataset)

    def _delivery(self, table: str, dataset: Dataset) -> Delivery:
        return Delivery.from_archive(read_table(self.spark, self.path(table)), dataset)

    @cached_property
    def transactions(self) -> DataFrame:
        return self._read(TRANSACTIONS)

    @cached_property
    def merchants(self) -> DataFrame:
        return self._read(MERCHANTS)

    @cached_property
    def feed(self) -> DataFrame:
        return self._read(FEED)

    @cached_property
    def merchant_updates(self) -> DataFrame:
        return self._read(MERCHANT_UPDATES)

    @cached_property
    def store_card(self) -> DataFrame:
        return self._read(STORE_CARD)

    @cached_property
    def installment_terms(self) -> DataFrame:
        return self._read(INSTALLMENT_TERMS)

    @cached_property
    def transaction_delivery(self) -> Delivery:
        return self._delivery(self.TRANSACTION_LINES, TRANSACTIONS)

    @cached_property
    def merchant_delivery(self) -> Delivery:
        return self._delivery(self.MERCHANT_LINES, MERCHANTS)
