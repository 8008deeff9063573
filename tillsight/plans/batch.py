"""Sales analysis job: read and validate inputs, quarantine rows, write ten results and a report."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillsight.analytics.installments import STANDARD_TERMS, CreditTerms
from tillsight.operators.literals import literal_table
from tillsight.plans import controls, report
from tillsight.plans.results import (
    POPULAR_MERCHANT_COUNT,
    SALE_COLUMNS,
    ResultSpec,
    SharedAggregates,
    standard_results,
)
from tillsight.quality.funnel import Screening
from tillsight.quality.merchants import store_merchant_names
from tillsight.quality.rules import STANDARD_RULES, QualityRules
from tillsight.quality.sales import warn_of_no_sales, fill_missing_category
from tillsight.session import run_concurrently
from tillsight.sources.datasets import MERCHANTS, TRANSACTIONS
from tillsight.sources.readers import read_dataset
from tillsight.storage.files import Location
from tillsight.storage.outputs import OutputDirectory
from tillsight.storage.run_log import RunLog, log_event
from tillsight.storage.scratch import materialize, materialize_small

log = logging.getLogger(__name__)

LOG_FILE = "pipeline.log"


@dataclass(frozen=True)
class BatchSettings:
    """Input paths, output options, quality rules and business assumptions for a run.

    The log is written to ``log_path``, which defaults to a file in the output directory.
    ``time_zone`` applies only to timezone-aware Parquet timestamps.
    """

    transactions_path: str
    merchants_path: str
    output_dir: str
    output_format: str = "csv"
    rules: QualityRules = STANDARD_RULES
    terms: CreditTerms = STANDARD_TERMS
    popular_merchants: int = POPULAR_MERCHANT_COUNT
    log_path: str | None = None
    time_zone: str = "UTC"


class BatchRun:
    """A single run of the batch job.

    The constructor validates the settings and both inputs, so an invalid run fails before writing
    any output. After that, a failed result is logged and the others continue. Each output is fully
    overwritten, so it is safe to rerun in the output directory of an interrupted run.

    ``counts`` holds input row counts by disposition, ``statuses`` the status of each result and the
    report, and ``written`` this run's outputs, read back from storage. ``run_log`` is saved after
    each phase and on a fatal error.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: BatchSettings,
        results: Mapping[str, ResultSpec] | None = None,
        output: OutputDirectory | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self.results = results or standard_results(
            settings.popular_merchants, settings.terms
        )
        self.output = output or OutputDirectory(
            spark, settings.output_dir, settings.output_format
        )
        log_path = settings.log_path or (self.output.location / LOG_FILE).path
        self.run_log = RunLog(Location(spark, str(log_path)))
        read = partial(read_dataset, spark, zone=settings.time_zone)
        with self.run_log.listening():
            self.transactions = read(settings.transactions_path, TRANSACTIONS)
            self.merchants = read(settings.merchants_path, MERCHANTS)
        self.counts: Mapping[str, int] = {}
        self.statuses: dict[str, str] = {}
        self.written: dict[str, DataFrame] = {}
        self._computed: dict[str, DataFrame] = {}

    def run(self) -> Self:
        """Run the job end to end."""
        self.write_tables(*self.results)
        with self.run_log.recording():
            self._write_report()
            failures = sum(status != "written" for status in self.statuses.values())
            log_event(
                logging.INFO,
                f"Job complete; {failures} outputs failed",
                "complete",
                "job",
            )
        return self

    def write_tables(self, *result_names: str) -> None:
        """Validate the transactions, then write the quarantined rows and the requested results."""
        with self.run_log.recording():
            log.info("Job started with %s", self.settings)
        with self.run_log.recording():
            self._write_tables(result_names)

    def _write_tables(self, result_names: Sequence[str]) -> None:
        screening, merchant_names = run_concurrently(
            self.spark,
            partial(Screening, self.transactions, self.settings.rules, SALE_COLUMNS),
            partial(store_merchant_names, self.merchants),
        )
        self.counts = screening.counts
        log.info("Rows by disposition: %s", self.counts)
        if clean_count := self.counts["clean"]:
            log_event(
                logging.INFO,
                f"{clean_count} rows are clean sales",
                "clean",
                "sales",
                clean_count,
            )
        else:
            warn_of_no_sales()

        self._withdraw_report(
            "A run has begun to replace the tables and has not finished."
        )
        sales = fill_missing_category(screening.sales())
        specs = [self.results[name] for name in result_names]
        with screening, merchant_names, SharedAggregates(
            sales, merchant_names.rows, specs
        ) as aggregates:
            quarantined, *statuses = run_concurrently(
                self.spark,
                partial(screening.quarantine, self.output),
                *(partial(self._produce, spec, aggregates) for spec in specs),
            )
        self.written.update(quarantined)
        self.statuses.update(zip(result_names, statuses, strict=True))

    def _produce(self, spec: ResultSpec, aggregates: SharedAggregates) -> str:
        """Materialize a result before writing it, to distinguish query and write failures."""
        materialize_fn = materialize if spec.grows else materialize_small
        try:
            df = self._computed[spec.name] = materialize_fn(aggregates.compute(spec))
        except Exception:
            log.exception(
                "Could not compute %s; going on with the other results", spec.name
            )
            return "query_failed"
        try:
            self.written[spec.name] = self.output.publish(spec.name, spec.in_order(df))
        except Exception:
            log.exception(
                "Could not write %s; going on with the other results", spec.name
            )
            return "write_failed"
        return "written"

    def _write_report(self) -> None:
        """Write the report if every result was computed, even if some writes failed."""
        if missing := ", ".join(
            name for name in self.results if name not in self._computed
        ):
            log.warning("No report is written, for want of %s", missing)
            self._withdraw_report(f"The latest run could not compute {missing}.")
            self.statuses["report"] = "skipped"
            return
        try:
            self.output.write_document(report.REPORT_FILE, self._report_text())
            self.statuses["report"] = "written"
        except Exception:
            log.exception("Could not write %s", report.REPORT_FILE)
            self.statuses["report"] = "write_failed"

    def _report_text(self) -> str:
        section_tasks = [
            partial(report.section, spec, self._computed[name])
            for name, spec in self.results.items()
        ]
        summary = report.build_quality_summary(self.counts, self.settings.rules)
        return report.render_report(
            summary, run_concurrently(self.spark, *section_tasks), self.settings.terms
        )

    def _withdraw_report(self, reason: str) -> None:
        """Replace any previous report with a notice, since it would not match the new tables."""
        try:
            if (report_file := self.output.location / report.REPORT_FILE).exists():
                report_file.write_text(f"There is no report. {reason}\n")
        except Exception:
            log.exception("Could not withdraw the earlier %s", report.REPORT_FILE)

    def control_totals(self) -> DataFrame:
        """Return each output's row count, sales count and total amount, read back from storage."""
        return controls.control_totals(self.spark, self.written)

    def status_table(self) -> DataFrame:
        """Return the ``status`` of each result and the report, with row counts where written."""
        ddl = "output_name string, status string"
        statuses = literal_table(self.spark, list(self.statuses.items()), ddl)
        results = {
            name: df for name, df in self.written.items() if name in self.results
        }
        counts = controls.control_totals(self.spark, results).select(
            "output_name", "row_count"
        )
        return statuses.join(counts, "output_name", "left")
