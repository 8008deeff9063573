"""Recovery drills: test the batch job on real data with injected faults and restarts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans.batch import BatchRun, BatchSettings
from tillsight.plans.results import standard_results
from tillsight.quality.rules import QualityRules
from tillsight.storage.outputs import OutputDirectory


class InjectedFault(RuntimeError):
    """Raised to simulate a failure during a recovery drill."""


class _FaultyOutput(OutputDirectory):
    """An output directory that simulates a write failure for one output."""

    def __init__(self, spark: SparkSession, settings: BatchSettings, unwritable: str):
        super().__init__(spark, settings.output_dir, settings.output_format)
        self.unwritable = unwritable

    def write(self, name: str, df: DataFrame) -> None:
        if name == self.unwritable:
            raise InjectedFault(f"Drill: {name} cannot be written")
        super().write(name, df)


def run_with_faults(
    spark: SparkSession, settings: BatchSettings, uncomputable: str, unwritable: str
) -> BatchRun:
    """Run the job, injecting a query failure into one result and a write failure into another."""

    def raise_fault(aggregate_df: DataFrame) -> DataFrame:
        raise InjectedFault(f"Drill: {uncomputable} cannot be computed")

    results = standard_results(settings.popular_merchants, settings.terms)
    results[uncomputable] = replace(results[uncomputable], compute=raise_fault)
    return BatchRun(
        spark, settings, results, _FaultyOutput(spark, settings, unwritable)
    ).run()


def stop_and_restart(
    spark: SparkSession,
    settings: BatchSettings,
    stop_after: str,
    corrected_rules: QualityRules,
) -> BatchRun:
    """Stop after writing the quarantined rows and one result, then rerun with corrected rules."""
    BatchRun(spark, settings).write_tables(stop_after)
    return BatchRun(spark, replace(settings, rules=corrected_rules)).run()
