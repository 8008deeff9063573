-- The feed's sales by whether they were first received within each waiting time.
WITH sales AS (
    SELECT purchase_amount, purchase_date, min(received_at) AS received_at
    FROM transaction_feed WHERE authorized_flag = 'Y' AND ($is_valid)
    GROUP BY $business_key
), tried AS (
    SELECT minutes / 60 AS waiting_hours, purchase_amount,
           received_at > purchase_date + to_minutes(minutes) AS is_late
    FROM sales, unnest([15, 60, 360, 1440, 4320, 10080, 43200, 129600]) w(minutes)
)
SELECT waiting_hours,
       count(*) FILTER (NOT is_late) AS timely_sales,
       coalesce(sum(purchase_amount) FILTER (NOT is_late), 0) AS timely_revenue,
       count(*) FILTER (is_late) AS late_sales,
       coalesce(sum(purchase_amount) FILTER (is_late), 0) AS late_revenue
FROM tried GROUP BY waiting_hours
