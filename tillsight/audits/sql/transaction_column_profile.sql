-- Nulls, distinct values and the most frequent value's rows, per column.
WITH as_text AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (if(purchase_amount = 0, 0, purchase_amount) AS purchase_amount)
          FROM historical_transactions)
), frequencies AS (
    SELECT column_name, count(*) AS n
    FROM (UNPIVOT as_text ON COLUMNS(*) INTO NAME column_name VALUE content)
    GROUP BY column_name, content
), total AS (
    SELECT count(*) AS row_count,
           unnest(['customer_id', 'month_lag', 'purchase_date', 'authorized_flag', 'category',
                   'installments', 'merchant_category_id', 'subsector_id', 'merchant_id',
                   'purchase_amount', 'city_id', 'state_id']) AS column_name
    FROM historical_transactions
)
SELECT column_name, row_count, (row_count - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(n) AS distinct_count, coalesce(max(n), 0) AS top_value_rows
FROM total LEFT JOIN frequencies USING (column_name)
GROUP BY column_name, row_count
