-- The payments whose copies disagree. Wrapping a value in a list makes null count as one.
SELECT $business_key, count(*) AS copies,
       count(DISTINCT (authorized_flag, category, merchant_category_id, month_lag, state_id,
                       subsector_id)) AS versions,
       count(*) FILTER (authorized_flag = 'Y') AS approved_copies,
       concat_ws(',',
           if(count(DISTINCT [authorized_flag]) > 1, 'authorized_flag', NULL),
           if(count(DISTINCT [category]) > 1, 'category', NULL),
           if(count(DISTINCT [merchant_category_id]) > 1, 'merchant_category_id', NULL),
           if(count(DISTINCT [month_lag]) > 1, 'month_lag', NULL),
           if(count(DISTINCT [state_id]) > 1, 'state_id', NULL),
           if(count(DISTINCT [subsector_id]) > 1, 'subsector_id', NULL)) AS differing_columns
FROM historical_transactions
WHERE ($is_complete)
GROUP BY $business_key
HAVING versions > 1
