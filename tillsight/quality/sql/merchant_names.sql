-- The name of each listed merchant id.
SELECT merchant_id, min(merchant_name) AS merchant_name FROM merchants GROUP BY merchant_id
