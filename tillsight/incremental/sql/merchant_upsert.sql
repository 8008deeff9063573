-- The merchant list after all its updates.
WITH listed AS (
    SELECT * FROM ($merchant_names) WHERE merchant_id IS NOT NULL
), deciding AS (
    SELECT * FROM merchant_updates WHERE merchant_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT merchant_id, merchant_name, update_id,
       if(merchant_id IN (SELECT merchant_id FROM listed), 'updated', 'inserted') AS origin
FROM deciding WHERE NOT is_deleted
UNION ALL
SELECT merchant_id, merchant_name, NULL, 'untouched'
FROM listed ANTI JOIN deciding USING (merchant_id)
