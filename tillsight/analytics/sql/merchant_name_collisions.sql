-- The names that several selling ids share.
SELECT merchant, count(*) AS id_count, sum(n)::BIGINT AS sales_count, sum(amount) AS revenue,
       first(merchant_id ORDER BY n DESC, merchant_id) AS main_merchant_id,
       max(n) / sum(n) AS main_share
FROM (SELECT merchant, merchant_id, count(*) AS n, sum(purchase_amount) AS amount
      FROM ($clean_sales) GROUP BY ALL)
GROUP BY merchant
HAVING count(*) > 1
