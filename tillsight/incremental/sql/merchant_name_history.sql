-- The periods in which a merchant was listed under one name.
WITH states AS (
    SELECT merchant_id, merchant_name, NULL::TIMESTAMP AS valid_from, false AS is_deleted
    FROM ($merchant_names)
    UNION ALL
    SELECT merchant_id, if(is_deleted, NULL, merchant_name), updated_at, is_deleted
    FROM merchant_updates
    QUALIFY row_number() OVER (PARTITION BY merchant_id, updated_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM states
    WHERE merchant_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY merchant_id ORDER BY valid_from NULLS FIRST)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER in_time
         OR merchant_name IS DISTINCT FROM lag(merchant_name) OVER in_time
)
SELECT merchant_id, merchant_name, valid_from,
       lead(valid_from) OVER (PARTITION BY merchant_id ORDER BY valid_from NULLS FIRST) AS valid_to
FROM changes
QUALIFY NOT is_deleted
