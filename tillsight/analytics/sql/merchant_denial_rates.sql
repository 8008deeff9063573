-- Denials per merchant id, against the overall rate.
WITH tries AS ($payment_attempts)
SELECT merchant_id, count(*) AS attempts, count(*) FILTER (is_denied) AS denied_count,
       avg(is_denied::INT) AS denial_rate, sum(if(is_denied, purchase_amount, 0)) AS denied_amount,
       avg(is_denied::INT) / nullif((SELECT avg(is_denied::INT) FROM tries), 0) AS rate_ratio
FROM tries
GROUP BY merchant_id
