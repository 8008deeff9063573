-- Monthly revenue against that of a month and a year before.
WITH months AS (
    SELECT merchant_id, date_trunc('month', purchase_date)::DATE AS month_start,
           sum(purchase_amount) AS revenue
    FROM ($clean_sales) GROUP BY ALL
)
SELECT m.*, m.revenue / p.revenue AS month_ratio, m.revenue / y.revenue AS year_ratio,
       sum(m.revenue) OVER (PARTITION BY m.merchant_id ORDER BY m.month_start) AS running_revenue
FROM months m
LEFT JOIN months p
  ON p.merchant_id = m.merchant_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y
  ON y.merchant_id = m.merchant_id AND y.month_start = m.month_start - INTERVAL 12 MONTHS
