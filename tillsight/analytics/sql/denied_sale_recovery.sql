-- Each denial and the first approved retry within an hour.
WITH tries AS ($payment_attempts)
SELECT d.* EXCLUDE (is_denied), min(a.purchase_date) AS recovered_at,
       min(epoch_us(a.purchase_date) - epoch_us(d.purchase_date)) / 1e6 AS wait_seconds
FROM tries d
LEFT JOIN (SELECT * FROM tries WHERE NOT is_denied) a
  ON a.customer_id = d.customer_id AND a.merchant_id = d.merchant_id
 AND a.purchase_amount = d.purchase_amount
 AND a.purchase_date > d.purchase_date AND a.purchase_date <= d.purchase_date + INTERVAL 1 HOUR
WHERE d.is_denied
GROUP BY ALL
