-- The rows of each disposition in each purchase month.
SELECT date_trunc('month', purchase_date)::DATE AS month_start,
       count(*) FILTER (disposition = 'malformed') AS malformed,
       count(*) FILTER (disposition = 'duplicate') AS duplicate,
       count(*) FILTER (disposition = 'invalid_timestamp') AS invalid_timestamp,
       count(*) FILTER (disposition = 'outlier_amount') AS outlier_amount,
       count(*) FILTER (disposition = 'denied') AS denied,
       count(*) FILTER (disposition = 'clean') AS clean
FROM ($classified_rows)
GROUP BY ALL
