-- The six lines of the report's quality table.
WITH funnel AS (
    SELECT * FROM ($quality_funnel) WHERE disposition <> 'duplicate'
), stages AS (
    SELECT line_no, stage, sum(row_count)::BIGINT AS row_count,
           (SELECT sum(row_count) FROM funnel) AS total
    FROM (VALUES
        (1, 'Malformed (null in required columns)', ['malformed']),
        (2, 'Invalid timestamps (outside 2000-2030)', ['invalid_timestamp']),
        (3, 'Outlier amounts (<=0 or >1M)', ['outlier_amount']),
        (4, 'Denied transactions (authorized_flag != Y)', ['denied']),
        (5, 'Total removed', ['malformed', 'invalid_timestamp', 'outlier_amount', 'denied']),
        (6, 'Clean rows for analysis', ['clean'])) s(line_no, stage, dispositions)
    JOIN funnel ON list_contains(dispositions, disposition)
    GROUP BY ALL
)
SELECT line_no, stage, row_count, 100 * row_count / nullif(total, 0) AS "percent",
       format(if(line_no < 5, '| {} | {:,} | {:.2f}% |', '| **{}** | **{:,}** | **{:.2f}%** |'),
              stage, row_count, round(coalesce("percent", 0)::DECIMAL(18, 10), 2)::DOUBLE) AS line
FROM stages
