"""Named queries for the batch job and its steps. Each takes a session and a data directory.

All queries write to ``output_dir``, which defaults to a new folder under the shared directory. The
ten single-result queries also take a ``file_format``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, rtrim, split

from tillsight.operators.literals import literal_table
from tillsight.plans import drills, report
from tillsight.plans.batch import BatchRun, BatchSettings
from tillsight.plans.results import (
    POPULAR_MERCHANT_COUNT,
    SALE_COLUMNS,
    SharedAggregates,
    standard_results,
)
from tillsight.quality.funnel import count_dispositions
from tillsight.quality.merchants import merchant_names
from tillsight.quality.rules import QualityRules
from tillsight.quality.sales import select_sales
from tillsight.session import map_concurrently
from tillsight.sources.datasets import MERCHANTS, TRANSACTIONS
from tillsight.sources.readers import DataDirectory
from tillsight.storage.outputs import OutputDirectory
from tillsight.storage.scratch import ScratchTable, resolve_job_folder

# Corrected amount bounds used by the restart drill.
NARROW_AMOUNT_RULES = QualityRules(min_amount=10.0, max_amount=5000.0)


def _write_result(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output_dir: str | None,
    file_format: str,
    popular_merchants: int = POPULAR_MERCHANT_COUNT,
) -> DataFrame:
    """Compute a single result, write it in sorted order and return the written data."""
    output = OutputDirectory(
        spark, resolve_job_folder(spark, output_dir, "result"), file_format
    )
    result = standard_results(popular_merchants)[name]
    result_df = result.compute_alone(DataDirectory(spark, data_dir))
    return output.publish(name, result.in_order(result_df))


def top_merchants_by_month_city(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Return the top five merchants by total sales for each month and city."""
    return _write_result(spark, data_dir, "question_1", output_dir, file_format)


def avg_sale_by_merchant_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Return the average sale amount per merchant and state, in descending order."""
    return _write_result(spark, data_dir, "question_2", output_dir, file_format)


def peak_hours_by_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Return the top three hours of the day by total sales for each category."""
    return _write_result(spark, data_dir, "question_3", output_dir, file_format)


def popular_merchants_primary_city(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    count: int = POPULAR_MERCHANT_COUNT,
) -> DataFrame:
    """Return the top merchants by sales count, each with the city where it sells most often."""
    name = "question_4_popular_merchants"
    return _write_result(spark, data_dir, name, output_dir, file_format, count)


def top_categories_by_city(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Return the top three categories by sales count for each city."""
    name = "question_4_category_correlation"
    return _write_result(spark, data_dir, name, output_dir, file_format)


def top_cities_by_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Return the top ten cities by revenue, to recommend where a new merchant should open."""
    return _write_result(spark, data_dir, "question_5_cities", output_dir, file_format)


def top_categories_by_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Return the top ten categories by revenue, to recommend what a new merchant should sell."""
    return _write_result(
        spark, data_dir, "question_5_categories", output_dir, file_format
    )


def monthly_revenue_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Return revenue and sales volume by calendar month, to show seasonality."""
    return _write_result(
        spark, data_dir, "question_5_monthly_patterns", output_dir, file_format
    )


def hourly_revenue_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Return revenue and sales volume by hour of the day, to help choose opening hours."""
    return _write_result(
        spark, data_dir, "question_5_hourly_patterns", output_dir, file_format
    )


def installment_margin(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Return profit by number of installments, assuming a flat default rate."""
    name = "question_5_installment_analysis"
    return _write_result(spark, data_dir, name, output_dir, file_format)


def _build_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    transactions: str = TRANSACTIONS.name,
    merchants: str = MERCHANTS.name,
    output_format: str = "csv",
) -> BatchSettings:
    data = DataDirectory(spark, data_dir)
    job_folder = resolve_job_folder(spark, output_dir, "sales-analysis")
    return BatchSettings(
        data.path(transactions), data.path(merchants), job_folder, output_format
    )


def sales_analysis_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the job on Parquet payments and CSV merchants; write CSV and return control totals."""
    settings = _build_settings(
        spark, data_dir, output_dir, merchants=DataDirectory.MERCHANT_LINES
    )
    return BatchRun(spark, settings).run().control_totals()


def batch_run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the job and return its log events for rejected input, quarantined rows and writes."""
    settings = _build_settings(
        spark, data_dir, output_dir, merchants=DataDirectory.MERCHANT_LINES
    )
    log_df = BatchRun(spark, settings).run().run_log.read()
    return log_df.dropna(subset="event").select(
        "event", "subject", "level", "row_count"
    )


def sales_analysis_csv_to_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the job on CSV payments and Parquet merchants; write Parquet, return control totals."""
    csv_name = DataDirectory.TRANSACTION_LINES
    settings = _build_settings(
        spark, data_dir, output_dir, transactions=csv_name, output_format="parquet"
    )
    return BatchRun(spark, settings).run().control_totals()


def batch_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    corrected: QualityRules = NARROW_AMOUNT_RULES,
) -> DataFrame:
    """Simulate a restart with corrected amount bounds, leaving no stale or duplicate output."""
    settings = _build_settings(spark, data_dir, output_dir)
    return drills.stop_and_restart(
        spark, settings, "question_1", corrected
    ).control_totals()


def batch_failure_isolation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inject one compute failure and one write failure, and return the status of each output."""
    settings = _build_settings(spark, data_dir, output_dir)
    run = drills.run_with_faults(
        spark, settings, uncomputable="question_2", unwritable="question_5_cities"
    )
    return run.status_table()


def quality_summary_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the data quality summary (rows removed per stage) as Markdown table lines."""
    counts = count_dispositions(DataDirectory(spark, data_dir).transactions).first()
    summary = report.build_quality_summary(counts.asDict())
    output = OutputDirectory(spark, resolve_job_folder(spark, output_dir, "report"))
    output.write_document("QUALITY.md", report.render_quality_summary(summary) + "\n")
    return literal_table(spark, summary, report.SUMMARY_DDL)


def report_markdown_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first rows of each of the ten results as Markdown table lines."""
    data = DataDirectory(spark, data_dir)
    results = standard_results().values()
    sales_df = select_sales(data.transactions, "state_id", "category").select(
        *SALE_COLUMNS
    )
    names_df = merchant_names(data.merchants)
    with ScratchTable(sales_df) as sales_table, SharedAggregates(
        sales_table.rows, names_df, results
    ) as aggregates:
        tables = map_concurrently(
            spark,
            lambda result: report.render_result_excerpt(
                result, aggregates.compute(result)
            ),
            results,
        )

    blocks = [
        "\n".join([f"## {result.name}", "", *lines]) for result, lines in tables.items()
    ]
    output = OutputDirectory(spark, resolve_job_folder(spark, output_dir, "report"))
    output.write_document("TABLES.md", "\n\n".join(blocks) + "\n")
    numbered_lines = [
        (result.name, line_no, line)
        for result, lines in tables.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return literal_table(
        spark, numbered_lines, "output_name string, line_no int, line string"
    )


def sales_report_document(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the job and return its REPORT.md, one row per line."""
    run = BatchRun(
        spark, _build_settings(spark, data_dir, output_dir, output_format="parquet")
    ).run()
    report_df = spark.read.text(
        (run.output.location / report.REPORT_FILE).path, wholetext=True
    )
    lines_df = report_df.select(posexplode(split(rtrim("value", lit("\n")), "\n")))
    return lines_df.select((col("pos") + 1).alias("line_no"), col("col").alias("line"))
