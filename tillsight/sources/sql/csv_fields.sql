-- The fields of each row of data_lines, read as text, integers, doubles and times.
SELECT file_name, texts,
       [if(regexp_full_match(t, '[+-]?\d+'), try_cast(t AS INT), NULL) FOR t IN texts] AS ints,
       [if(regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
           try_cast(t AS DOUBLE), NULL) FOR t IN texts] AS doubles,
       [if(strftime(try_cast(t AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = t
           AND t >= '0001' AND len(t) = 19,
           try_cast(t AS TIMESTAMP), NULL) FOR t IN texts] AS times
FROM (
    SELECT file_name,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
               [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
                FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS texts
    FROM data_lines)
