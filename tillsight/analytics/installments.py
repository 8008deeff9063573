"""Impact of installment plans on merchant profitability."""

from dataclasses import astuple, dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_union,
    ceil,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from tillsight.analytics.questions import revenue_profile
from tillsight.analytics.tally import roll_up
from tillsight.functions.money import money_desc, money_sum
from tillsight.operators.joins import lookup
from tillsight.operators.ranking import argmax
from tillsight.storage.scratch import materialize

# Installment counts at or above this sentinel mean the plan length is unknown.
UNKNOWN_INSTALLMENTS = 999
# Prevents floating-point error from rounding an integer quotient up to the next integer.
ROUNDING_TOLERANCE = 1e-6

# The formulas accept floats for report text and Columns for queries.
Figure = TypeVar("Figure", float, Column)


@dataclass(frozen=True)
class CreditTerms:
    """Credit model assumptions: gross margin, plan default rate and share paid before default."""

    gross_margin: float = 0.25
    default_rate: float = 0.229
    paid_on_default: float = 0.5

    def __post_init__(self):
        if not (
            self.gross_margin > 0 and all(0 <= share <= 1 for share in astuple(self))
        ):
            raise ValueError(
                f"Credit terms are shares from 0 to 1, with some margin: {self}"
            )

    def loss_rate(self, default_probability: Figure) -> Figure:
        """Return the expected share of revenue lost to defaults."""
        return default_probability * (1 - self.paid_on_default)

    def margin(self, plan_share: Figure) -> Figure:
        """Return the profit margin when ``plan_share`` of revenue comes from installment plans."""
        return self.gross_margin - plan_share * self.loss_rate(self.default_rate)

    def compounded_default(self, installments: Figure) -> Figure:
        """Return the cumulative default probability when risk compounds per installment."""
        return 1 - (1 - self.default_rate) ** installments


STANDARD_TERMS = CreditTerms()


def is_installment_plan() -> Column:
    """Return whether a sale has more than one installment. Null counts are treated as cash sales."""
    return (col("installments") > 1).eqNullSafe(True)


def _compounded_default_rate(terms: CreditTerms) -> Column:
    return when(
        is_installment_plan(), terms.compounded_default(col("installments"))
    ).otherwise(0.0)


def margin_by_plan(tally: DataFrame, terms: CreditTerms = STANDARD_TERMS) -> DataFrame:
    """Compute profit by installment count, assuming a flat default rate across plans."""
    revenue = col("total_revenue")
    loss_rate = when(
        is_installment_plan(), terms.loss_rate(terms.default_rate)
    ).otherwise(0.0)
    margin = terms.margin(is_installment_plan().cast("double"))
    return revenue_profile(tally, "installments", mean="avg_amount").withColumns(
        {
            "is_installment": is_installment_plan(),
            "revenue_collected": revenue * (1 - loss_rate),
            "cost_of_goods": revenue * (1 - terms.gross_margin),
            "net_profit": revenue * margin,
            "profit_margin": when(revenue > 0, margin).otherwise(0.0),
        }
    )


def compounded_margin(
    tally: DataFrame, terms: CreditTerms = STANDARD_TERMS
) -> DataFrame:
    """Compare profit by installment count under the compounded and flat default models."""
    revenue = col("total_revenue")
    default_prob = _compounded_default_rate(terms)
    margin = terms.gross_margin - terms.loss_rate(default_prob)
    return revenue_profile(tally, "installments").select(
        "installments",
        revenue,
        default_prob.alias("default_probability"),
        (revenue * margin).alias("net_profit"),
        margin.alias("profit_margin"),
        (revenue * terms.margin(is_installment_plan().cast("double"))).alias(
            "flat_net_profit"
        ),
    )


def profit_by_merchant(
    tally: DataFrame, terms: CreditTerms = STANDARD_TERMS
) -> DataFrame:
    """Compute each merchant's profit, default loss and the cash revenue matching its plan profit."""
    cash_revenue = col("cash_revenue")
    plan_revenue = col("plan_revenue")
    loss = plan_revenue * terms.loss_rate(terms.default_rate)
    profit = terms.gross_margin * (cash_revenue + plan_revenue) - loss
    merchant_revenue = tally.groupBy("merchant").agg(
        money_sum("revenue", where=~is_installment_plan()).alias("cash_revenue"),
        money_sum("revenue", where=is_installment_plan()).alias("plan_revenue"),
    )
    return merchant_revenue.withColumns(
        {
            "default_loss": loss,
            "net_profit": profit,
            "profit_margin": try_divide(profit, cash_revenue + plan_revenue),
            "break_even_cash": plan_revenue * terms.margin(1.0) / terms.gross_margin,
        }
    )


def evaluate_installment_limits(
    sales: DataFrame, terms: CreditTerms = STANDARD_TERMS
) -> DataFrame:
    """Simulate revenue and profit per category for installment limits of 1 and each observed length.

    The default rate is treated as annual and compounded monthly. A plan over the limit is shortened
    if the new monthly payment is no more than the customer's highest monthly payment on any sale;
    otherwise the sale is lost. A limit therefore trades lost sales for fewer defaults. ``is_best``
    flags the most profitable limit, with ties going to the lowest.
    """
    plan_length = when(is_installment_plan(), col("installments")).otherwise(1)
    sales = materialize(
        sales.select("customer_id", "category", "revenue", plan_length.alias("length"))
    )
    max_payments = sales.groupBy("customer_id").agg(
        F.max(expr("revenue / length")).alias("means")
    )
    min_affordable_length = least(
        "length", ceil(try_divide("revenue", "means") - ROUNDING_TOLERANCE)
    )
    plan_totals = (
        lookup(sales, max_payments, "customer_id")
        .groupBy("category", "length", min_affordable_length.alias("shortest"))
        .agg(money_sum("revenue").alias("revenue"))
    )
    category_window = Window.partitionBy("category")
    limits = array_union(collect_set("length").over(category_window), array(lit(1)))
    retained_revenue = when(
        col("shortest") <= col("max_installments"), col("revenue")
    ).otherwise(0.0)
    default_prob = when(
        is_installment_plan(), terms.compounded_default(col("installments") / 12)
    ).otherwise(0.0)
    profit = retained_revenue * (terms.gross_margin - terms.loss_rate(default_prob))
    scenarios = (
        plan_totals.withColumn("limits", limits)
        .withColumn("max_installments", explode("limits"))
        .withColumn("installments", least("length", "max_installments"))
        .groupBy("category", "max_installments")
        .agg(
            money_sum(retained_revenue).alias("kept_revenue"),
            F.sum(profit).alias("net_profit"),
        )
    )
    rank_window = category_window.orderBy(money_desc("net_profit"), "max_installments")
    return scenarios.withColumn("is_best", row_number().over(rank_window) == 1)


def receivables(tally: DataFrame, terms: CreditTerms = STANDARD_TERMS) -> DataFrame:
    """Compute the amount due, expected loss and outstanding balance per merchant ID and month.

    Plans are due in equal monthly installments starting in the purchase month; other sales are due
    immediately. Defaulters pay only the early installments, so losses fall on the later ones. Plans
    of unknown length are reported with a null ``due_month``. Sales are aggregated by month and plan
    length first, so the explode multiplies aggregated rows rather than individual sales.
    """
    has_known_length = col("parts") < UNKNOWN_INSTALLMENTS
    plan_length = when(
        is_installment_plan(), least("installments", lit(UNKNOWN_INSTALLMENTS))
    ).otherwise(1)
    plan_totals = roll_up(
        tally.withColumn("parts", plan_length), "merchant_id", "month_start", "parts"
    )
    payment_numbers = sequence(
        lit(1), when(has_known_length, col("parts")).otherwise(1)
    )

    payment_number = col("number")
    monthly_payment = col("revenue") / col("parts")
    missed_payments = greatest(
        payment_number - col("parts") * terms.paid_on_default, lit(0.0)
    )
    loss_rate = (
        when(~has_known_length, terms.loss_rate(terms.default_rate))
        .when(col("parts") > 1, terms.default_rate * least(missed_payments, lit(1.0)))
        .otherwise(0.0)
    )
    amount_due = when(has_known_length, monthly_payment).otherwise(col("revenue"))
    due_month = when(has_known_length, add_months("month_start", payment_number - 1))
    return (
        plan_totals.withColumn("number", explode(payment_numbers))
        .groupBy("merchant_id", due_month.alias("due_month"))
        .agg(
            F.sum(amount_due).alias("amount_due"),
            F.sum(amount_due * loss_rate).alias("expected_loss"),
            F.sum(amount_due * (1 - loss_rate)).alias("expected_cash"),
            F.sum(
                when(
                    has_known_length, monthly_payment * (col("parts") - payment_number)
                )
            ).alias("outstanding"),
        )
    )


def recommend_by_subsector(
    tally: DataFrame, terms: CreditTerms = STANDARD_TERMS
) -> DataFrame:
    """Return each subsector's top city, category, month and hour, and its margin after defaults.

    Grouping sets aggregate revenue for all four dimensions in one pass. Each dimension is null in
    the rows of the other grouping sets.
    """
    dimensions = ("city_id", "category", "month_num", "hour")
    grouping_sets = [["subsector_id", dimension] for dimension in dimensions]
    totals = tally.groupingSets(grouping_sets, "subsector_id", *dimensions).agg(
        money_sum("revenue").alias("revenue"),
        money_sum("revenue", where=is_installment_plan()).alias("plan_revenue"),
    )
    is_hour_grouping = col("hour").isNotNull()
    revenue = money_sum("revenue", where=is_hour_grouping)
    plan_share = try_divide(money_sum("plan_revenue", where=is_hour_grouping), revenue)
    return totals.groupBy("subsector_id").agg(
        revenue.alias("total_revenue"),
        *(
            argmax(dimension, F.round("revenue", 2)).alias(f"best_{dimension}")
            for dimension in dimensions
        ),
        plan_share.alias("installment_share"),
        terms.margin(plan_share).alias("profit_margin"),
    )
