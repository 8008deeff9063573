-- The rows that amounts in (10, 5000] send to quarantine, and where the usual bounds put them.
WITH folders(disposition, folder) AS (
    VALUES ('malformed', 'quarantine_malformed'),
           ('invalid_timestamp', 'quarantine_invalid_timestamps'),
           ('outlier_amount', 'quarantine_outlier_amounts'),
           ('denied', 'quarantine_denied'),
           ('clean', 'sales')
)
SELECT if(disposition IN ('denied', 'clean') AND (purchase_amount <= 10 OR purchase_amount > 5000),
          'quarantine_outlier_amounts', folder) AS old_folder,
       folder AS destination, c.* EXCLUDE (disposition)
FROM ($classified_rows) c JOIN folders USING (disposition)
WHERE old_folder <> 'sales'
