-- The ten-minute windows in which a card was denied three times or more.
WITH denied AS (
    SELECT DISTINCT $business_key, time_bucket(INTERVAL 5 MINUTES, purchase_date) AS mark
    FROM transaction_feed
    WHERE authorized_flag IS DISTINCT FROM 'Y' AND customer_id IS NOT NULL AND ($is_valid)
)
SELECT customer_id, window_start, count(*) AS denials,
       count(DISTINCT merchant_id) AS merchant_count, sum(purchase_amount) AS denied_amount
FROM (SELECT *, unnest([mark, mark - INTERVAL 5 MINUTES]) AS window_start FROM denied)
GROUP BY ALL
HAVING count(*) >= 3
