"""Customer value and retention metrics, computed from pre-aggregated sales (``tally``)."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, lit

from tillsight.analytics.tally import roll_up
from tillsight.functions.clock import midnight, month_index
from tillsight.functions.money import money_sum
from tillsight.operators.cumulative import exact_quantiles, histogram
from tillsight.storage.scratch import materialize


def compute_rfm_scores(
    tally: DataFrame, as_of: date, num_buckets: int = 5
) -> DataFrame:
    """Score customers from 1 to ``num_buckets`` on recency, frequency and spend before ``as_of``.

    A score is one plus the number of exact quantile cutoffs the metric exceeds, so equal values
    get equal scores. Using cutoffs avoids ranking all customers in an unpartitioned window.
    """
    eligible_sales = tally.filter(
        isnotnull("customer_id") & (col("purchase_date") < midnight(as_of))
    )
    customers = materialize(
        eligible_sales.groupBy("customer_id").agg(
            datediff(lit(as_of), F.max("sale_date")).alias("recency_days"),
            F.sum("sales_count").alias("sales_count"),
            F.round(money_sum("revenue"), 2).alias("spend"),
        )
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("sales_count"),
        "spend_score": col("spend"),
    }
    metric_values = customers.select(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    value_counts = histogram(
        metric_values.unpivot([], list(metrics), "score", "merit"), ["score"], "merit"
    )
    probabilities = {
        f"cut_{bucket}": Fraction(bucket, num_buckets)
        for bucket in range(1, num_buckets)
    }
    cutoff_rows = exact_quantiles(value_counts, ["score"], "merit", probabilities).take(
        len(metrics)
    )
    cutoffs = {
        row.score: [row[column] for column in probabilities] for row in cutoff_rows
    }

    def score_metric(name: str) -> Column:
        return sum(
            ((metrics[name] > cutoff).cast("int") for cutoff in cutoffs.get(name, [])),
            lit(1),
        )

    return customers.withColumns({name: score_metric(name) for name in metrics})


def cohort_retention(tally: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    months_since = month_index("month_start") - month_index("cohort_month")
    cohorts = (
        roll_up(tally.dropna(subset="customer_id"), "customer_id", "month_start")
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
        )
    )
    # Every customer is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_customers") / cohort_size}
    )
