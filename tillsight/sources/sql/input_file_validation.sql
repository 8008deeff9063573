-- The verdict on each delivered file.
WITH lines AS (
    SELECT *, 'historical_transactions' AS dataset,
           ['city_id', 'merchant_id', 'purchase_amount', 'purchase_date', 'state_id'] AS needed,
           ['customer_id', 'month_lag', 'purchase_date', 'authorized_flag', 'category',
            'installments', 'merchant_category_id', 'subsector_id', 'merchant_id',
            'purchase_amount', 'city_id', 'state_id'] AS declared
    FROM transaction_csv_lines
    UNION ALL
    SELECT *, 'merchants', ['merchant_id'],
           ['merchant_name', 'merchant_id', 'merchant_group_id', 'merchant_category_id',
            'subsector_id', 'numerical_1', 'numerical_2', 'most_recent_sales_range',
            'most_recent_purchases_range', 'avg_sales_lag3', 'avg_purchases_lag3',
            'active_months_lag3', 'avg_sales_lag6', 'avg_purchases_lag6', 'active_months_lag6',
            'avg_sales_lag12', 'avg_purchases_lag12', 'active_months_lag12', 'city_id',
            'state_id']
    FROM merchant_csv_lines
), files AS (
    SELECT dataset, file_name, needed, declared,
           coalesce(string_split(min(line_text) FILTER (line_no = 1), ','), []) AS found,
           count(*) FILTER (line_no <> 1 AND line_text <> '') AS data_lines
    FROM lines GROUP BY ALL
)
SELECT dataset, file_name,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'unsupported_format'
            WHEN len(lacking) > 0 THEN 'missing_columns'
            WHEN found <> declared THEN 'header_mismatch'
            ELSE 'ok' END AS status,
       coalesce(array_to_string(lacking, ','), '') AS missing_columns, data_lines
FROM (SELECT *, [c FOR c IN needed IF NOT list_contains(found, c)] AS lacking FROM files)
