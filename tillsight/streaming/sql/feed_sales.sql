-- The business key and merchant of every sale in the feed.
WITH historical_transactions AS (SELECT * FROM transaction_feed)
SELECT $business_key, merchant FROM ($clean_sales)
