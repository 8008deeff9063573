-- Each category's revenue by weekday and hour.
SELECT *, revenue / sum(revenue) OVER (PARTITION BY category) AS week_share
FROM (SELECT category, isodow(purchase_date)::INT AS weekday, hour(purchase_date)::INT AS hour,
             sum(purchase_amount) AS revenue, count(*) AS sales_count
      FROM ($clean_sales) GROUP BY ALL)
