-- Each day's feed rows by what was known about them.
WITH receipts AS (
    SELECT * FROM transaction_feed UNION ALL BY NAME SELECT * FROM historical_transactions
), judged AS (
    SELECT *, CASE
        WHEN NOT ($is_complete) THEN 'malformed'
        WHEN bool_or(feed_id IS NULL) OVER payment THEN 'known'
        WHEN row_number() OVER (payment ORDER BY received_at, feed_id) > 1 THEN 'resent'
        ELSE 'new' END AS kind
    FROM receipts
    WINDOW payment AS (PARTITION BY ($is_complete), $business_key)
)
SELECT received_at::DATE AS received_date, count(*) AS row_count,
       count(*) FILTER (kind = 'malformed') AS malformed_rows,
       count(*) FILTER (kind = 'known') AS in_history_rows,
       count(*) FILTER (kind = 'resent') AS resent_rows,
       count(*) FILTER (kind = 'new') AS new_rows,
       count(*) FILTER (kind = 'new' AND received_at > purchase_date + INTERVAL 24 HOURS) AS late_rows
FROM judged
WHERE feed_id IS NOT NULL
GROUP BY ALL
