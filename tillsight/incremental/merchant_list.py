"""Maintain a merchant table from out-of-order inserts, updates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, struct, when

from tillsight.operators.timeline import as_of_join, with_neighbour
from tillsight.quality.merchants import (
    merchant_names,
    deduplicate_merchants,
    with_merchant_name,
)
from tillsight.sources.datasets import MERCHANT_UPDATES, MERCHANTS
from tillsight.storage.keyed import KeyedTable


class MerchantTable:
    """A table with one record per merchant id, versioned by ``(updated_at, update_id)``.

    Deleted merchants are kept as versioned tombstones so that an older, late-arriving update
    cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        ddl = f"{MERCHANT_UPDATES.ddl}, was_listed boolean"
        self.table = KeyedTable(spark, path, ddl, ["merchant_id"])

    def start_from(self, merchants: DataFrame) -> None:
        """Initialize the table from a merchant snapshot, unless it already exists."""
        if self.table.exists():
            return
        snapshot_df = deduplicate_merchants(
            MERCHANTS.conform(merchants).dropna(subset="merchant_id")
        )
        metadata_cols = {
            "update_id": lit(None).cast("bigint"),
            "updated_at": lit(None).cast("timestamp_ntz"),
            "is_deleted": lit(False),
            "was_listed": lit(True),
        }
        self._keep_latest(snapshot_df.withColumns(metadata_cols))

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates, writing only the records that change."""
        changes_df = MERCHANT_UPDATES.conform(updates).dropna(subset="merchant_id")
        self._keep_latest(changes_df.withColumn("was_listed", lit(False)))

    def _keep_latest(self, incoming_df: DataFrame) -> None:
        """Upsert records, keeping the latest version per id. A null version sorts as the oldest."""
        version_cols = ("updated_at", "update_id")
        value_cols = [
            c
            for c in MERCHANT_UPDATES.columns
            if c not in (*version_cols, "merchant_id")
        ]

        def merge_latest(existing_df: DataFrame) -> DataFrame:
            versions = existing_df.unionByName(incoming_df).groupBy("merchant_id")
            return versions.agg(
                F.max(struct(*version_cols, *value_cols)).alias("record"),
                bool_or("was_listed").alias("was_listed"),
            ).select("merchant_id", "record.*", "was_listed")

        self.table.update(incoming_df.select("merchant_id"), merge_latest)

    def read(self) -> DataFrame:
        """Return the non-deleted records with their latest ``update_id`` and ``origin``."""
        origin = (
            when(isnull("update_id"), "untouched")
            .when(col("was_listed"), "updated")
            .otherwise("inserted")
        )
        active_df = self.table.read().filter(~col("is_deleted"))
        return active_df.select(*MERCHANTS.columns, "update_id", origin.alias("origin"))


def with_name_as_of(
    sales: DataFrame, merchants: DataFrame, updates: DataFrame
) -> DataFrame:
    """Add the ``merchant`` name as of each purchase, and the ``update_id`` that set it.

    Purchases before a merchant's first update use the name in ``merchants``. Falls back to the
    merchant id if the merchant was deleted or had no name at the time.
    """
    name_updates_df = updates.select(
        "merchant_id",
        "updated_at",
        "update_id",
        when(~col("is_deleted"), col("merchant_name")).alias("new_name"),
    ).dropna(subset="merchant_id")
    joined_df = as_of_join(
        sales,
        name_updates_df,
        ["merchant_id"],
        "purchase_date",
        "updated_at",
        "update_id",
    )
    resolved_name = when(isnull("update_id"), col("merchant")).otherwise(
        coalesce("new_name", "merchant_id")
    )
    return with_merchant_name(joined_df, merchant_names(merchants)).select(
        *sales.columns, resolved_name.alias("merchant"), "update_id"
    )


def name_history(merchants: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of merchant names with ``[valid_from, valid_to)`` periods.

    A null bound is open-ended. Updates that keep the same name do not start a new period, and no
    period covers the time a merchant is deleted. Timestamp ties go to the highest ``update_id``.
    """
    snapshot_df = merchant_names(merchants).withColumn("is_deleted", lit(False))
    name = when(~col("is_deleted"), col("merchant_name")).alias("merchant_name")
    state = struct("is_deleted", name).alias("state")
    states_df = (
        updates.unionByName(snapshot_df, allowMissingColumns=True)
        .dropna(subset="merchant_id")
        .groupBy("merchant_id", col("updated_at").alias("valid_from"))
        .agg(F.max(struct("update_id", state))["state"].alias("state"))
    )
    lagged_df = with_neighbour(states_df, ["merchant_id"], "valid_from", "state")
    changes_df = lagged_df.filter(~col("state").eqNullSafe(col("neighbour")))
    periods_df = with_neighbour(
        changes_df, ["merchant_id"], "valid_from", "valid_from", later=True
    )
    return periods_df.filter(~col("state.is_deleted")).select(
        "merchant_id",
        "state.merchant_name",
        "valid_from",
        col("neighbour").alias("valid_to"),
    )
