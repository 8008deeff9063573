-- Revenue per hour and city from the rows that came within a day.
WITH timely AS (
    SELECT * FROM transaction_feed WHERE received_at <= purchase_date + INTERVAL 24 HOURS
)
SELECT date_trunc('hour', purchase_date) AS hour_start, city_id, sum(purchase_amount) AS revenue,
       count(*) AS sales_count
FROM (SELECT * FROM timely $only_sales)
GROUP BY ALL
