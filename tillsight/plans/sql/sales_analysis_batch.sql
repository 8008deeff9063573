-- The job's control totals when the merchants come from their CSV files.
WITH merchants AS ($read_merchants_csv)
SELECT * FROM ($batch_control_totals)
