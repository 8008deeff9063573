"""Builders for small input tables. All cards, merchants and payments are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillsight.operators.literals import literal_table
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
from tillsight.sources.readers import DataDirectory

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
TABLES = {
    **{
        dataset.name: dataset
        for dataset in (TRANSACTIONS, MERCHANTS, FEED, MERCHANT_UPDATES)
    },
    **{dataset.name: dataset for dataset in (STORE_CARD, INSTALLMENT_TERMS)},
    DataDirectory.TRANSACTION_LINES: LINE_ARCHIVE,
    DataDirectory.MERCHANT_LINES: LINE_ARCHIVE,
}


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def payment(
    time: str | None = "2023-05-10 12:00", amount: float | None = 10.0, **columns
) -> dict:
    """Build a valid, authorized payment, with optional column overrides."""
    return {
        "customer_id": "c1",
        "month_lag": 0,
        "purchase_date": time and parse_timestamp(time),
        "authorized_flag": "Y",
        "category": "books",
        "installments": 1,
        "merchant_category_id": 1,
        "subsector_id": 1,
        "merchant_id": "m1",
        "purchase_amount": amount,
        "city_id": 1,
        "state_id": 1,
    } | columns


def merchant(merchant_id: str | None, name: str | None, **columns) -> dict:
    return {"merchant_id": merchant_id, "merchant_name": name} | columns


def values(dataset: Dataset, row: dict) -> tuple:
    return tuple(row.get(name) for name in dataset.columns)


def create_dataframe(
    spark: SparkSession, dataset: Dataset, rows: Iterable[dict]
) -> DataFrame:
    return literal_table(spark, [values(dataset, row) for row in rows], dataset.ddl)


def make_archive_rows(
    file_name: str, lines: Iterable[str], first: int = 1
) -> list[dict]:
    numbered_lines = enumerate(lines, start=first)
    return [
        {"file_name": file_name, "line_no": n, "line_text": text}
        for n, text in numbered_lines
    ]


def write_table(path: Path, dataset: Dataset, rows: Iterable[dict]) -> None:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in dataset.types.items()]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_data_directory(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for name, dataset in TABLES.items():
        write_table(data_dir / f"{name}.parquet", dataset, rows.get(name, []))
    return str(data_dir)


def generate_payments(
    spark: SparkSession, first: int, end: int, **columns: str
) -> DataFrame:
    """Generate a distinct valid payment per ``id`` in a range; ``columns`` are SQL over ``id``."""
    overrides = {
        "purchase_date": "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 20 MINUTES"
    } | columns
    exprs = {name: lit(value) for name, value in payment(None).items()}
    exprs |= {name: expr(sql) for name, sql in overrides.items()}
    return spark.range(first, end).select(
        [
            exprs[name].cast(dtype).alias(name)
            for name, dtype in TRANSACTIONS.types.items()
        ]
    )
