-- Each id's busiest city, against its cities on record.
WITH sold AS (
    SELECT merchant_id, first(city_id ORDER BY n DESC, city_id) AS primary_city_id,
           max(n) / sum(n) AS primary_share, count(*) AS city_count
    FROM (SELECT merchant_id, city_id, count(*) AS n FROM ($clean_sales) GROUP BY ALL)
    GROUP BY merchant_id
), recorded AS (
    SELECT merchant_id, list(city_id) AS cities FROM merchants WHERE city_id IS NOT NULL GROUP BY ALL
)
SELECT sold.*, CASE WHEN cities IS NULL THEN 'unknown'
                    WHEN list_contains(cities, primary_city_id) THEN 'match'
                    ELSE 'mismatch' END AS status
FROM sold LEFT JOIN recorded USING (merchant_id)
