-- The five leading merchants of each month and city in the feed.
WITH historical_transactions AS (SELECT * FROM transaction_feed)
SELECT strftime(month_start, '%b %Y') AS month, city_id, merchant, place AS "position",
       revenue AS purchase_total, sales_count AS no_of_sales
FROM ($ranked_merchants)
WHERE place <= 5
