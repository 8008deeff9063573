"""Definitions of the batch job's ten results: output name, computation and sort order."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from threading import Lock
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from tillsight.analytics import questions
from tillsight.analytics.installments import STANDARD_TERMS, CreditTerms, margin_by_plan
from tillsight.analytics.tally import (
    to_sales_aggregate,
    aggregate_by_merchant,
    select_grouping_set,
    roll_up,
    roll_up_grouping_sets,
    aggregate_sales,
)
from tillsight.functions.money import money_desc
from tillsight.quality.merchants import merchant_names
from tillsight.sources.readers import DataDirectory
from tillsight.storage.scratch import ScratchTable

# Default number of top merchants to list, ranked by sales count.
POPULAR_MERCHANT_COUNT = 20

# Sales columns required to compute all results.
SALE_COLUMNS = (
    "merchant_id",
    "purchase_date",
    "purchase_amount",
    "installments",
    "city_id",
    "state_id",
    "category",
)


@dataclass(frozen=True)
class ResultSpec:
    """Definition of an output table.

    ``compute`` takes sales aggregated by ``dimensions``, and also by merchant if ``named`` is set.
    ``grows`` marks results whose row count scales with the number of merchants.
    """

    name: str
    compute: Callable[[DataFrame], DataFrame]
    dimensions: tuple[str, ...]
    order: Callable[[], list[Column | str]]
    named: bool = False
    grows: bool = False
    report_rows: int = 20

    def in_order(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self.order())

    def compute_alone(self, data: DataDirectory) -> DataFrame:
        """Compute just this result from the raw tables, reading only the columns it needs."""
        agg_df = aggregate_sales(data.transactions, *self.dimensions)
        if self.named:
            agg_df = aggregate_by_merchant(
                agg_df, merchant_names(data.merchants), *self.dimensions
            )
        return self.compute(agg_df)


def standard_results(
    popular_merchants: int = POPULAR_MERCHANT_COUNT, terms: CreditTerms = STANDARD_TERMS
) -> dict[str, ResultSpec]:
    """Return the result specs keyed by output folder name, in report order."""
    results = [
        ResultSpec(
            "question_1",
            questions.top_merchants,
            dimensions=questions.MONTH_CITY_KEY,
            order=lambda: [
                "month",
                "city_id",
                money_desc("purchase_total"),
                "merchant",
            ],
            named=True,
            grows=True,
            report_rows=30,
        ),
        ResultSpec(
            "question_2",
            questions.average_sale,
            dimensions=("state_id",),
            order=lambda: [desc("average_amount"), "merchant", "state_id"],
            named=True,
            grows=True,
        ),
        ResultSpec(
            "question_3",
            questions.peak_hours,
            dimensions=("category", "hour"),
            order=lambda: ["category", "hour"],
            report_rows=30,
        ),
        ResultSpec(
            "question_4_popular_merchants",
            partial(questions.popular_merchants, count=popular_merchants),
            dimensions=("city_id",),
            order=lambda: [desc("total_transactions"), "merchant"],
            named=True,
        ),
        ResultSpec(
            "question_4_category_correlation",
            questions.top_categories,
            dimensions=("city_id", "category"),
            order=lambda: ["city_id", desc("category_count"), "category"],
        ),
        ResultSpec(
            "question_5_cities",
            questions.best_cities,
            dimensions=("city_id",),
            order=lambda: [money_desc("total_revenue"), "city_id"],
        ),
        ResultSpec(
            "question_5_categories",
            questions.best_categories,
            dimensions=("category",),
            order=lambda: [money_desc("total_revenue"), "category"],
        ),
        ResultSpec(
            "question_5_monthly_patterns",
            partial(questions.revenue_profile, dimension="month_num"),
            dimensions=("month_num",),
            order=lambda: ["month_num"],
        ),
        ResultSpec(
            "question_5_hourly_patterns",
            partial(questions.revenue_profile, dimension="hour"),
            dimensions=("hour",),
            order=lambda: ["hour"],
        ),
        ResultSpec(
            "question_5_installment_analysis",
            partial(margin_by_plan, terms=terms),
            dimensions=("installments",),
            order=lambda: ["installments"],
        ),
    ]
    return {result.name: result for result in results}


class AggregateSpec(NamedTuple):
    """The grain of a sales aggregate: its ``dimensions``, plus merchant if ``named`` is set."""

    dimensions: tuple[str, ...]
    named: bool = False

    def serves(self, result: ResultSpec) -> bool:
        return self.named == result.named and set(result.dimensions) <= set(
            self.dimensions
        )


# These aggregates cover all ten results. Only the merchant aggregate scales with the input size.
MERCHANT_AGGREGATE = AggregateSpec(("month_start", "city_id", "state_id"), named=True)
MARKET_AGGREGATES = (
    AggregateSpec(("city_id", "category")),
    AggregateSpec(("category", "month_num", "hour", "installments")),
)


class SharedAggregates:
    """Computes results from materialized aggregates to avoid rescanning sales for each result.

    The market aggregates are small and computed in a single scan. The merchant aggregate is large,
    so it is materialized only if more than one of the requested ``results`` uses it.

    Tables are built lazily on first use, so a failure affects only the results that depend on that
    table. All tables are discarded when the ``with`` block exits.
    """

    def __init__(
        self, sales_df: DataFrame, names: DataFrame, results: Iterable[ResultSpec]
    ):
        self._sales = to_sales_aggregate(sales_df)
        self._names = names
        self._merchant_readers = sum(map(MERCHANT_AGGREGATE.serves, results))
        self._stored: dict[str, ScratchTable] = {}
        self._locks: dict[str, Lock] = {}

    def compute(self, result: ResultSpec) -> DataFrame:
        """Compute the DataFrame for a result. Thread-safe."""
        return result.compute(self._tally_for(result))

    def _tally_for(self, result: ResultSpec) -> DataFrame:
        if MERCHANT_AGGREGATE.serves(result) and self._merchant_readers > 1:
            return self._once("merchants", partial(self._summarize, MERCHANT_AGGREGATE))
        for spec in MARKET_AGGREGATES:
            if spec.serves(result):
                markets_df = self._once("markets", self._summarize_markets)
                return select_grouping_set(markets_df, *spec.dimensions)
        return self._summarize(AggregateSpec(result.dimensions, result.named))

    def _once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._stored:
                self._stored[name] = ScratchTable(build())
        return self._stored[name].rows

    def _summarize(self, spec: AggregateSpec) -> DataFrame:
        if spec.named:
            return aggregate_by_merchant(
                self._sales, self._names, *spec.dimensions
            ).drop("merchant_id")
        return roll_up(self._sales, *spec.dimensions)

    def _summarize_markets(self) -> DataFrame:
        return roll_up_grouping_sets(
            self._sales, [spec.dimensions for spec in MARKET_AGGREGATES]
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table in self._stored.values():
            table.discard()
