-- The ids on which the merchant table and its CSV export disagree.
WITH listed AS (
    SELECT * FROM ($merchant_names) WHERE merchant_id IS NOT NULL
), exported AS (
    SELECT merchant_id, min(merchant_name) AS merchant_name
    FROM ($read_merchants_csv) WHERE merchant_id IS NOT NULL GROUP BY merchant_id
)
SELECT coalesce(l.merchant_id, e.merchant_id) AS merchant_id,
       CASE WHEN e.merchant_id IS NULL THEN 'not_exported'
            WHEN l.merchant_id IS NULL THEN 'not_listed'
            ELSE 'other_name' END AS difference,
       l.merchant_name AS listed_name, e.merchant_name AS exported_name
FROM listed l FULL JOIN exported e ON l.merchant_id = e.merchant_id
WHERE l.merchant_id IS DISTINCT FROM e.merchant_id
   OR l.merchant_name IS DISTINCT FROM e.merchant_name
