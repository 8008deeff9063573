"""Forecast daily sales per city as weekly level * weekday share * seasonal factor.

Most cities have too few sales for a reliable estimate, so each is shrunk towards the market, more
strongly for smaller samples. Seasonal factors come from market-wide daily totals for all prior
years, which take one value per day regardless of data volume. The full history is used.
"""

import math
from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    lit,
    posexplode,
    when,
)

from tillsight.analytics.tally import roll_up
from tillsight.functions.clock import midnight
from tillsight.storage.scratch import materialize

RECENT_DAYS = 28
# Half-life of the exponential decay applied to sales when estimating a city's market share.
HALF_LIFE_DAYS = 364

# Number of sales at which a city's own data has the same weight as the prior.
LEVEL_PRIOR_WEIGHT = 400
SEASONALITY_PRIOR_WEIGHT = 2000


def _date_range(start: date, count: int) -> list[date]:
    return [start + timedelta(days=offset) for offset in range(count)]


def _date_range_before(end: date, count: int) -> list[date]:
    return _date_range(end - timedelta(days=count), count)


def _decay_weight(age: int | Column) -> float | Column:
    return 0.5 ** (age / HALF_LIFE_DAYS)


class MarketSeasonality:
    """Market-wide seasonality, estimated from daily sales counts before ``cutoff``."""

    def __init__(self, daily_sales: Mapping[date, int], cutoff: date):
        self.daily_sales = daily_sales
        self.cutoff = cutoff
        weekday_counts = [1] * 7
        for day, sales in daily_sales.items():
            weekday_counts[day.weekday()] += sales
        self.weekday_shares = [sales / sum(weekday_counts) for sales in weekday_counts]

    def sales_before(self, end: date, days: int) -> int:
        return sum(
            self.daily_sales.get(day, 0) for day in _date_range_before(end, days)
        )

    def recent_share(self) -> float:
        """Return the ratio of the last four weeks' sales to decay-weighted total sales."""
        ages = (
            ((self.cutoff - day).days, sales) for day, sales in self.daily_sales.items()
        )
        decayed_total = math.fsum(sales * _decay_weight(age) for age, sales in ages)
        return (
            self.sales_before(self.cutoff, RECENT_DAYS) / decayed_total
            if decayed_total
            else 0.0
        )

    def season(self, day: date) -> float:
        """Return the seasonal factor for ``day``, relative to the four weeks before the cutoff.

        Some holidays have a fixed date and others a fixed weekday. A few years of data cannot
        distinguish them, so the matching date and matching weekday are averaged for each prior
        year. Years are weighted by sales volume. Returns 1 if no prior year has enough sales.
        """
        total_demand = total_baseline = 0.0
        for years in range(
            1, self.cutoff.year - min(self.daily_sales, default=day).year + 1
        ):
            week_offset = timedelta(weeks=round(years * 365.25 / 7))
            past_cutoff = self.cutoff - week_offset
            baseline_sales = self.sales_before(past_cutoff, RECENT_DAYS)
            prev_sales = self.sales_before(
                past_cutoff - timedelta(days=RECENT_DAYS), RECENT_DAYS
            )
            if min(baseline_sales, prev_sales) >= RECENT_DAYS:
                same_date = date(day.year - years, day.month, 1) + timedelta(
                    days=day.day - 1
                )
                total_demand += fmean(map(self._demand, (day - week_offset, same_date)))
                total_baseline += baseline_sales / RECENT_DAYS
        return total_demand / total_baseline if total_baseline else 1.0

    def _demand(self, day: date) -> float:
        """Return weekday-adjusted sales, median-smoothed unless ``day`` is a significant peak."""

        def adjusted_sales(sale_day: date) -> float:
            return self.daily_sales.get(sale_day, 0) / (
                7 * self.weekday_shares[sale_day.weekday()]
            )

        rolling_median = median(
            map(adjusted_sales, _date_range(day - timedelta(days=7), 15))
        )
        is_peak = adjusted_sales(day) > rolling_median + 4 * math.sqrt(
            rolling_median + 1
        )
        return adjusted_sales(day) if is_peak else rolling_median


def forecast_city_sales(
    sales_agg: DataFrame, cutoff: date, horizon: int = 28
) -> DataFrame:
    """Forecast ``horizon`` days starting at ``cutoff`` for each city with earlier sales.

    The result includes ``forecast``, ``actual_sales`` (0 where the input has none) and
    ``baseline``, the city's daily mean over the four weeks before the cutoff.
    """
    dates = _date_range(cutoff, horizon)
    in_range = sales_agg.filter(
        col("purchase_date") < midnight(cutoff + timedelta(days=horizon))
    )
    daily = materialize(roll_up(in_range, "city_id", "sale_date").drop("revenue"))
    age = datediff(lit(cutoff), "sale_date")
    market_totals = daily.filter(age > 0).groupBy("sale_date").sum("sales_count")
    market = MarketSeasonality(dict(market_totals.collect()), cutoff)

    def sum_sales_if(condition: Column) -> Column:
        return F.sum(when(condition, col("sales_count")).otherwise(0))

    recent = sum_sales_if(age <= RECENT_DAYS)
    expected = F.sum(col("sales_count") * _decay_weight(age)) * market.recent_share()
    weight = greatest(expected, recent) / (
        greatest(expected, recent) + LEVEL_PRIOR_WEIGHT
    )
    weekday_shares = [
        (
            sum_sales_if(F.weekday("sale_date") == weekday)
            + SEASONALITY_PRIOR_WEIGHT * share
        )
        / (F.sum("sales_count") + SEASONALITY_PRIOR_WEIGHT)
        for weekday, share in enumerate(market.weekday_shares)
    ]
    cities = daily.filter(age > 0).groupBy("city_id")
    cities = cities.agg(
        (recent / RECENT_DAYS).alias("baseline"),
        ((weight * recent + (1 - weight) * expected) * 7 / RECENT_DAYS).alias(
            "weekly_level"
        ),
        array(*weekday_shares).alias("rhythm"),
    )

    factors = posexplode(lit([market.season(day) for day in dates])).alias(
        "offset", "season"
    )
    forecast = (
        col("weekly_level") * col("rhythm")[F.weekday("sale_date")] * col("season")
    )
    return (
        cities.select("*", factors)
        .withColumn("sale_date", date_add(lit(cutoff), "offset"))
        .join(daily.filter(age <= 0), ["city_id", "sale_date"], "left")
        .select(
            "city_id",
            "sale_date",
            coalesce("sales_count", lit(0)).alias("actual_sales"),
            "baseline",
            forecast.alias("forecast"),
        )
    )
