-- The funnel over the whole feed.
WITH historical_transactions AS (SELECT * FROM transaction_feed)
SELECT disposition, row_count FROM ($quality_funnel)
