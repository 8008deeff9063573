-- The typed rows of the accepted payment files.
WITH data_lines AS (
    SELECT * FROM transaction_csv_lines
    WHERE line_no <> 1 AND line_text <> '' AND file_name IN (
        SELECT file_name FROM ($input_file_validation)
        WHERE dataset = 'historical_transactions' AND status = 'ok')
)
SELECT file_name,
       texts[1] AS customer_id,
       ints[2] AS month_lag,
       times[3] AS purchase_date,
       texts[4] AS authorized_flag,
       texts[5] AS category,
       ints[6] AS installments,
       ints[7] AS merchant_category_id,
       ints[8] AS subsector_id,
       texts[9] AS merchant_id,
       doubles[10] AS purchase_amount,
       ints[11] AS city_id,
       ints[12] AS state_id
FROM ($csv_fields)
