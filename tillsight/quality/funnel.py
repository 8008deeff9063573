"""Data quality funnel: classify and count raw rows by disposition, and quarantine rejected rows."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, spark_partition_id, struct, when

from tillsight.operators.literals import literal_table
from tillsight.quality.rules import (
    BUSINESS_KEY,
    DETAILS,
    DISPOSITIONS,
    STANDARD_RULES,
    QualityRules,
    is_approved,
    is_complete,
)
from tillsight.quality.sales import deduplicate
from tillsight.session import map_concurrently
from tillsight.sources.datasets import TRANSACTIONS
from tillsight.storage.outputs import OutputDirectory
from tillsight.storage.run_log import log_event
from tillsight.storage.scratch import ScratchTable

log = logging.getLogger(__name__)

# Quarantine output folder for each rejection reason.
QUARANTINE_FOLDERS = {
    "malformed": "quarantine_malformed",
    "invalid_timestamp": "quarantine_invalid_timestamps",
    "outlier_amount": "quarantine_outlier_amounts",
    "denied": "quarantine_denied",
}


def classify(
    transactions: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Deduplicate and add a ``disposition`` and a ``copies`` count, in one scan and one shuffle.

    Complete rows are reduced to one per payment. Malformed rows are merged only with identical rows
    from the same input partition, which preserves them all and avoids skew on null keys.
    """
    # Cast the amount to string to distinguish -0.0 from 0.0.
    match_cols = ["authorized_flag", *DETAILS, col("purchase_amount").cast("string")]
    malformed_key = when(~is_complete(), struct(spark_partition_id(), *match_cols))
    df = deduplicate(
        TRANSACTIONS.conform(transactions).withColumn("apart", malformed_key), "apart"
    )
    return df.withColumn("disposition", rules.disposition(is_complete(), is_approved()))


def _disposition_count_exprs() -> dict[str, Column]:
    """Build aggregate expressions over classified rows that count input rows per disposition."""
    count_exprs = {name: f"count_if(disposition = '{name}')" for name in DISPOSITIONS}
    count_exprs["malformed"] = "sum(if(disposition = 'malformed', copies, 0))"
    count_exprs["duplicate"] = "sum(if(disposition = 'malformed', 0, copies - 1))"
    return {name: F.expr(f"coalesce({expr}, 0)") for name, expr in count_exprs.items()}


def count_dispositions(
    transactions: DataFrame, *group_cols: Column, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Return one count column per disposition, overall or grouped by ``group_cols``.

    ``group_cols`` must derive from the business key. Only keys are shuffled, since counting does
    not require choosing which duplicate to keep.
    """
    payments_df = (
        TRANSACTIONS.conform(transactions)
        .groupBy(*BUSINESS_KEY, is_complete().alias("complete"))
        .agg(F.count("*").alias("copies"), bool_or(is_approved()).alias("approved"))
        .withColumn("disposition", rules.disposition(col("complete"), col("approved")))
    )
    count_exprs = [
        expr.alias(name) for name, expr in _disposition_count_exprs().items()
    ]
    return payments_df.groupBy(*group_cols).agg(*count_exprs)


def build_funnel_table(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Return each disposition's ``row_count`` and ``share`` of the input (null for empty input)."""
    total = sum(counts.values())
    rows = [
        (name, counts[name], counts[name] / total if total else None)
        for name in DISPOSITIONS
    ]
    return literal_table(
        spark, rows, "disposition string, row_count bigint, share double"
    )


class Screening(ScratchTable):
    """Classifies, counts and materializes raw transactions in a single pass.

    Rejected rows keep all columns. Clean rows make up most of the data, so only their
    ``sale_columns`` are stored. If ``sale_columns`` is empty, only rejected rows are stored.
    """

    def __init__(
        self,
        transactions: DataFrame,
        rules: QualityRules = STANDARD_RULES,
        sale_columns: Sequence[str] = (),
    ):
        unused_cols = [
            name for name in TRANSACTIONS.columns if name not in sale_columns
        ]
        nulled_cols = {
            name: F.expr(f"if(disposition = 'clean', NULL, {name})")
            for name in unused_cols
        }
        super().__init__(
            classify(transactions, rules).withColumns(nulled_cols),
            partition_by="disposition",
            keep=None if sale_columns else col("disposition") != "clean",
            **_disposition_count_exprs(),
        )
        self.sale_columns = sale_columns

    @property
    def counts(self) -> Mapping[str, int]:
        """Input row counts by disposition."""
        return self.metrics

    def sales(self) -> DataFrame:
        """Return the ``sale_columns`` of the clean rows."""
        return self.rows.filter(col("disposition") == "clean").select(
            *self.sale_columns
        )

    def rejects(self, disposition: str) -> DataFrame:
        """Return the rows to quarantine, restoring the duplicates of malformed rows."""
        df = self.rows.filter(col("disposition") == disposition)
        if disposition == "malformed":
            df = df.withColumn(
                "copies", F.expr("explode(array_repeat(true, int(copies)))")
            )
        return df.drop("copies", "disposition")

    def quarantine(self, output: OutputDirectory) -> dict[str, DataFrame]:
        """Write the rejected rows using ``write_quarantine``."""
        return write_quarantine(output, self.counts, self.rejects)


def write_quarantine(
    output: OutputDirectory,
    counts: Mapping[str, int],
    get_rejects: Callable[[str], DataFrame],
) -> dict[str, DataFrame]:
    """Write rejected rows by disposition and return the written data, keyed by folder name.

    No folder is created for a disposition with no rows. If one exists from a previous run, it is
    overwritten with an empty table to clear stale rows; a run never deletes another run's folders.
    """

    def write_rejects(disposition: str) -> DataFrame | None:
        folder = QUARANTINE_FOLDERS[disposition]
        count = counts[disposition]
        if count:
            # Denied payments are expected; other rejections indicate a source data problem.
            level = logging.INFO if disposition == "denied" else logging.WARNING
            log_event(
                level, f"{count} rows go to {folder}", "quarantined", folder, count
            )
            return output.publish(folder, get_rejects(disposition))
        if output.holds(folder):
            output.write(folder, get_rejects(disposition))
            log.info("Emptied %s, which an earlier run had filled", folder)
        return None

    written_dfs = map_concurrently(output.spark, write_rejects, QUARANTINE_FOLDERS)
    return {
        QUARANTINE_FOLDERS[reason]: df
        for reason, df in written_dfs.items()
        if df is not None
    }


def union_quarantine_folders(
    spark: SparkSession, folder_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Union all quarantined rows, adding a ``folder`` column with each row's source folder."""
    empty_df = literal_table(spark, [], f"folder string, {TRANSACTIONS.ddl}")
    labeled_dfs = (
        df.withColumn("folder", lit(name)) for name, df in folder_dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs, empty_df)
