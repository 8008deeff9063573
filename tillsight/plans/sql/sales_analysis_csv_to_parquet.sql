-- The job's control totals when the payments come from their CSV files.
WITH historical_transactions AS (SELECT * EXCLUDE (file_name) FROM ($read_transactions_csv))
SELECT * FROM ($batch_control_totals)
