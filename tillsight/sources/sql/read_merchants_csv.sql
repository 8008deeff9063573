-- The typed rows of the accepted merchant files.
WITH data_lines AS (
    SELECT * FROM merchant_csv_lines
    WHERE line_no <> 1 AND line_text <> '' AND file_name IN (
        SELECT file_name FROM ($input_file_validation)
        WHERE dataset = 'merchants' AND status = 'ok')
)
SELECT file_name,
       texts[1] AS merchant_name,
       texts[2] AS merchant_id,
       texts[3] AS merchant_group_id,
       ints[4] AS merchant_category_id,
       ints[5] AS subsector_id,
       doubles[6] AS numerical_1,
       doubles[7] AS numerical_2,
       texts[8] AS most_recent_sales_range,
       texts[9] AS most_recent_purchases_range,
       doubles[10] AS avg_sales_lag3,
       doubles[11] AS avg_purchases_lag3,
       ints[12] AS active_months_lag3,
       doubles[13] AS avg_sales_lag6,
       doubles[14] AS avg_purchases_lag6,
       ints[15] AS active_months_lag6,
       doubles[16] AS avg_sales_lag12,
       doubles[17] AS avg_purchases_lag12,
       ints[18] AS active_months_lag12,
       ints[19] AS city_id,
       ints[20] AS state_id
FROM ($csv_fields)
