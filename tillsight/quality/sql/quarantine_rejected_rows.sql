-- Each rejected row and its folder.
SELECT f.folder, c.* EXCLUDE (disposition)
FROM ($classified_rows) c
JOIN (VALUES ('malformed', 'quarantine_malformed'),
             ('invalid_timestamp', 'quarantine_invalid_timestamps'),
             ('outlier_amount', 'quarantine_outlier_amounts'),
             ('denied', 'quarantine_denied')) f(disposition, folder)
  ON f.disposition = c.disposition
