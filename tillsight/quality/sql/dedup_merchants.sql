-- One record per id: the smallest, comparing the name first and nulls last.
SELECT DISTINCT ON (merchant_id) * FROM merchants ORDER BY ALL NULLS LAST
