-- The sales of the history and the feed together.
SELECT * FROM ($all_payment_rows) $only_sales
