-- The rows of each disposition and their share of the input.
SELECT d.disposition, count(c.disposition) AS row_count,
       count(c.disposition) / nullif((SELECT count(*) FROM historical_transactions), 0) AS share
FROM (VALUES ('malformed'), ('duplicate'), ('invalid_timestamp'), ('outlier_amount'), ('denied'),
             ('clean')) d(disposition)
LEFT JOIN ($classified_rows) c ON c.disposition = d.disposition
GROUP BY d.disposition
