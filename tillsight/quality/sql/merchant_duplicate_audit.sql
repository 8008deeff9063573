-- How many merchant ids repeat.
SELECT coalesce(sum(records), 0)::BIGINT AS total_rows, count(*) AS unique_ids,
       coalesce(sum(records - 1), 0)::BIGINT AS duplicate_rows,
       count(*) FILTER (records > 1) AS repeated_ids,
       count(*) FILTER (name_count > 1) AS conflicting_ids
FROM (SELECT count(*) AS records, count(DISTINCT merchant_name) AS name_count
      FROM merchants GROUP BY merchant_id)
