"""Revalidate quarantined rows against corrected rules without rereading the raw input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tillsight.incremental.sales import SalesTable
from tillsight.quality.funnel import (
    QUARANTINE_FOLDERS,
    union_quarantine_folders,
    write_quarantine,
)
from tillsight.quality.rules import is_approved, is_complete
from tillsight.sources.datasets import TRANSACTIONS
from tillsight.storage.outputs import OutputDirectory
from tillsight.storage.scratch import ScratchTable
from tillsight.storage.versioned import VersionedTable

SALES = "sales"


def replay(quarantine: OutputDirectory, sales_table: SalesTable) -> DataFrame:
    """Revalidate and reroute quarantined rows using the current rules of ``sales_table``.

    Returns those rows with their ``old_folder`` and ``destination``. Stored sales that fail the
    current rules are moved to quarantine and included in the result.

    Rows are saved to a write-ahead journal before any folder is overwritten, and the journal is
    cleared on success. An interrupted replay resumes from the journal, so no rows are lost.
    """
    spark = quarantine.spark
    columns = TRANSACTIONS.columns
    ddl = f"old_folder string, {TRANSACTIONS.ddl}"
    journal = VersionedTable(spark, (quarantine.location / "_replay").path, ddl)
    if journal.read().isEmpty():
        existing_folders = filter(quarantine.holds, QUARANTINE_FOLDERS.values())
        folder_dfs = {
            name: quarantine.read(name, TRANSACTIONS.ddl) for name in existing_folders
        }
        pending_df = union_quarantine_folders(
            spark, folder_dfs | {SALES: sales_table.unacceptable()}
        )
        journal.replace(pending_df.withColumnRenamed("folder", "old_folder"))

    disposition = sales_table.rules.disposition(is_complete(), is_approved())
    staging_table = ScratchTable(
        journal.read(),
        withdrawn=count_if(col("old_folder") == SALES),
        **{status: count_if(disposition == status) for status in QUARANTINE_FOLDERS},
    )

    def filter_by_disposition(status: str) -> DataFrame:
        return staging_table.rows.filter(disposition == status).select(*columns)

    if staging_table.metrics["withdrawn"]:
        sales_table.withdraw(staging_table.rows.filter(col("old_folder") == SALES))
    sales_table.merge(filter_by_disposition("clean"))
    write_quarantine(quarantine, staging_table.metrics, filter_by_disposition)
    journal.replace(journal.read().limit(0))

    routed_df = staging_table.rows.select(
        "old_folder", disposition.alias("destination"), *columns
    )
    return routed_df.replace(
        QUARANTINE_FOLDERS | {"clean": SALES}, subset="destination"
    )
