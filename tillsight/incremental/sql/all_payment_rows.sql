-- The rows of the history and of the feed together.
SELECT * FROM historical_transactions
UNION ALL
SELECT * EXCLUDE (feed_id, received_at) FROM transaction_feed
