-- Each listed id's monthly averages over the last 3, 6 and 12 months of 2023.
SELECT m.merchant_id, lag_months,
       coalesce(sum(purchase_amount), 0) / lag_months AS avg_monthly_revenue,
       count(purchase_amount) / lag_months AS avg_monthly_sales,
       count(DISTINCT month(purchase_date))::INT AS active_months
FROM (SELECT DISTINCT merchant_id, unnest([3, 6, 12]) AS lag_months
      FROM merchants WHERE merchant_id IS NOT NULL) m
LEFT JOIN ($clean_sales) s
  ON s.merchant_id = m.merchant_id
 AND year(purchase_date) = 2023 AND month(purchase_date) > 12 - lag_months
GROUP BY m.merchant_id, lag_months
