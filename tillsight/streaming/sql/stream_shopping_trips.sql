-- Runs of a card's sales at most an hour apart.
WITH marked AS (
    SELECT *, purchase_date - lag(purchase_date) OVER card > INTERVAL 60 MINUTES AS after_pause
    FROM ($feed_sales) WHERE customer_id IS NOT NULL
    WINDOW card AS (PARTITION BY customer_id ORDER BY purchase_date)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER card AS trip FROM marked
    WINDOW card AS (PARTITION BY customer_id ORDER BY purchase_date)
)
SELECT customer_id, min(purchase_date) AS trip_start, max(purchase_date) AS trip_end,
       count(*) AS sales_count, count(DISTINCT merchant_id) AS merchant_count,
       sum(purchase_amount) AS spend
FROM numbered
GROUP BY customer_id, trip
