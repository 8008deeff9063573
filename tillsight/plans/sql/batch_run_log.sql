-- The events that a run on the payments and the merchant files must have logged.
WITH quarantine AS (
    SELECT folder, count(*) AS size FROM ($quarantine_rejected_rows) GROUP BY folder
), ids AS (
    SELECT count(*) AS records FROM ($read_merchants_csv) GROUP BY merchant_id
)
SELECT 'refused_file' AS event, file_name AS subject, 'WARNING' AS level, NULL::BIGINT AS row_count
FROM ($input_file_validation) WHERE dataset = 'merchants' AND status <> 'ok'
UNION ALL
SELECT 'repeated_ids', 'merchants', 'WARNING', sum(records - 1)::BIGINT FROM ids HAVING max(records) > 1
UNION ALL
SELECT 'quarantined', folder, if(folder = 'quarantine_denied', 'INFO', 'WARNING'), size FROM quarantine
UNION ALL
SELECT 'clean', 'sales', if(count(*) = 0, 'WARNING', 'INFO'), count(*) FROM ($clean_sales)
UNION ALL
SELECT 'saved', output_name, 'INFO', NULL FROM ($sales_analysis_batch)
UNION ALL
VALUES ('saved', 'REPORT.md', 'INFO', NULL), ('complete', 'job', 'INFO', NULL)
