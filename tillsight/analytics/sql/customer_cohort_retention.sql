-- The active customers of each cohort in each month since its first.
WITH sales AS (
    SELECT *, date_trunc('month', min(purchase_date) OVER (PARTITION BY customer_id))::DATE
                  AS cohort_month
    FROM ($clean_sales) WHERE customer_id IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, purchase_date::DATE)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, sum(purchase_amount) AS revenue,
       cohort_size, count(DISTINCT customer_id) / cohort_size AS retention
FROM sales JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
