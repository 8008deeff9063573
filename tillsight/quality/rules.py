"""Validation rules and deduplication keys for payment rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from tillsight.functions.clock import midnight
from tillsight.sources.datasets import TRANSACTIONS

# Payments have no unique id, so rows that match on these columns are treated as duplicates.
BUSINESS_KEY = (
    "customer_id",
    "merchant_id",
    "purchase_date",
    "purchase_amount",
    "installments",
    "city_id",
)

# The business key, reordered for sorting. Timestamps are nearly unique and nearly sorted, so
# putting them first resolves almost every comparison on the 8-byte sort prefix.
SORT_KEY = (
    "purchase_date",
    *(name for name in BUSINESS_KEY if name != "purchase_date"),
)

# Deduplication tiebreakers: the row with the smallest values in these columns is kept.
DETAILS = ("state_id", "category", "merchant_category_id", "subsector_id", "month_lag")

# The authorized_flag value for approved payments, and the default for a null category.
APPROVED_FLAG = "Y"
UNKNOWN_CATEGORY = "Unknown category"

# In order of precedence: each row is assigned the first matching disposition.
DISPOSITIONS = (
    "malformed",
    "duplicate",
    "invalid_timestamp",
    "outlier_amount",
    "denied",
    "clean",
)


def is_complete(required_cols: Sequence[str] = TRANSACTIONS.required) -> Column:
    """Check that all required columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in required_cols))


def is_approved() -> Column:
    """Check that the payment was approved. Null-safe: a null flag is treated as denied."""
    return col("authorized_flag").eqNullSafe(APPROVED_FLAG)


@dataclass(frozen=True)
class QualityRules:
    """Valid ranges for amounts, ``(min_amount, max_amount]``, and dates, ``[first_day, end_day)``."""

    min_amount: float = 0.0
    max_amount: float = 1_000_000.0
    first_day: date = date(2000, 1, 1)
    end_day: date = date(2030, 1, 1)

    def __post_init__(self):
        if not (self.min_amount < self.max_amount and self.first_day < self.end_day):
            raise ValueError(f"These bounds accept nothing: {self}")

    def date_in_range(self) -> Column:
        timestamp = col("purchase_date")
        return (timestamp >= midnight(self.first_day)) & (
            timestamp < midnight(self.end_day)
        )

    def amount_in_range(self) -> Column:
        """Check the amount bounds. NaN fails because Spark orders it above every number."""
        amount = col("purchase_amount")
        return (amount > self.min_amount) & (amount <= self.max_amount)

    def is_valid(self) -> Column:
        """Check that the row is complete and its date and amount are in range, approved or not."""
        return is_complete() & self.date_in_range() & self.amount_in_range()

    def is_sale(self) -> Column:
        """Check that the row is valid and approved. Does not exclude duplicates."""
        return self.is_valid() & is_approved()

    def disposition(self, complete: Column, approved: Column) -> Column:
        """Classify a deduplicated row by the first rule it fails, or as ``clean``."""
        return (
            when(~complete, "malformed")
            .when(~self.date_in_range(), "invalid_timestamp")
            .when(~self.amount_in_range(), "outlier_amount")
            .when(~approved, "denied")
            .otherwise("clean")
        )


STANDARD_RULES = QualityRules()
