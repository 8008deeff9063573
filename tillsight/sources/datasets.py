"""Schemas of the supported datasets: column names, types and required columns."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillsight.functions.clock import to_local_time

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """Raised when a dataset is missing required columns."""

    def __init__(self, dataset_name: str, columns: Iterable[str]):
        super().__init__(
            f"Missing columns in {dataset_name}: {', '.join(sorted(columns))}"
        )


def require_columns(
    df: DataFrame, columns: Iterable[str], dataset_name: str
) -> DataFrame:
    """Validate that ``df`` has all ``columns`` and return it. Does not trigger a Spark job."""
    actual_columns = df.columns
    missing_columns = [name for name in columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(dataset_name, missing_columns)
    return df


@dataclass(frozen=True)
class Dataset:
    """A named schema. ``types`` maps each column, in order, to its Spark SQL type."""

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def csv_header(self) -> str:
        return ",".join(self.types)

    def conform(self, df: DataFrame, zone: str = "UTC") -> DataFrame:
        """Cast ``df`` to the declared schema, raising if a required column is missing.

        Missing optional columns are filled with nulls and logged as warnings. Values that fail to
        cast silently become null. Undeclared columns are dropped. Timezone-aware timestamps are
        converted to local time in ``zone``, regardless of the session time zone.
        """
        source_schema = require_columns(df, self.required, self.name).dtypes
        if source_schema == list(self.types.items()):
            return df
        source_types = dict(source_schema)

        def resolve(name: str) -> Column:
            if name not in source_types:
                log.warning(
                    "%s has no column %s; it is filled with nulls", self.name, name
                )
                return lit(None)
            return (
                to_local_time(name, zone)
                if source_types[name] == "timestamp"
                else col(name)
            )

        return df.select(
            *(resolve(c).try_cast(dtype).alias(c) for c, dtype in self.types.items())
        )


# One row per attempted card payment. Column order matches the source files.
TRANSACTIONS = Dataset(
    "historical_transactions",
    {
        "customer_id": "string",
        "month_lag": "int",
        "purchase_date": "timestamp_ntz",
        "authorized_flag": "string",
        "category": "string",
        "installments": "int",
        "merchant_category_id": "int",
        "subsector_id": "int",
        "merchant_id": "string",
        "purchase_amount": "double",
        "city_id": "int",
        "state_id": "int",
    },
    required=("merchant_id", "purchase_amount", "purchase_date", "city_id", "state_id"),
)

# Merchant reference data. Column order matches the source files. IDs are not necessarily unique.
MERCHANTS = Dataset(
    "merchants",
    {
        "merchant_name": "string",
        "merchant_id": "string",
        "merchant_group_id": "string",
        "merchant_category_id": "int",
        "subsector_id": "int",
        "numerical_1": "double",
        "numerical_2": "double",
        "most_recent_sales_range": "string",
        "most_recent_purchases_range": "string",
        "avg_sales_lag3": "double",
        "avg_purchases_lag3": "double",
        "active_months_lag3": "int",
        "avg_sales_lag6": "double",
        "avg_purchases_lag6": "double",
        "active_months_lag6": "int",
        "avg_sales_lag12": "double",
        "avg_purchases_lag12": "double",
        "active_months_lag12": "int",
        "city_id": "int",
        "state_id": "int",
    },
    required=("merchant_id",),
)

FEED = Dataset(
    "transaction_feed",
    {"feed_id": "bigint", "received_at": "timestamp_ntz", **TRANSACTIONS.types},
    required=("feed_id", "received_at", *TRANSACTIONS.required),
)

MERCHANT_UPDATES = Dataset(
    "merchant_updates",
    {
        "update_id": "bigint",
        "updated_at": "timestamp_ntz",
        "is_deleted": "boolean",
        **MERCHANTS.types,
    },
    required=("update_id", "updated_at", "is_deleted", *MERCHANTS.required),
)

# Merchant agreements for the store card. A null accepts_from means a cash-only agreement.
INSTALLMENT_TERMS = Dataset(
    "installment_terms",
    {"terms_id": "bigint", "merchant_id": "string", "accepts_from": "timestamp_ntz"},
    required=("merchant_id", "accepts_from"),
)

# Store card payments. Merchants must sign up before they can offer installments on this card.
STORE_CARD = Dataset(
    "store_card_transactions", TRANSACTIONS.types, TRANSACTIONS.required
)

# Raw source files, archived in a table with one row per line.
LINE_ARCHIVE = Dataset(
    "line_archive",
    {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    required=("file_name", "line_no", "line_text"),
)
