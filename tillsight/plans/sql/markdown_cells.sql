-- Two select items: the names of a row's columns, and its values as Markdown cells.
list_value(UNPACK(alias(COLUMNS(*)))) AS titles,
list_value(UNPACK(coalesce(CASE typeof(COLUMNS(*))
    WHEN 'VARCHAR' THEN COLUMNS(*)::VARCHAR
    WHEN 'DOUBLE' THEN format('{:,.2f}', round(try_cast(COLUMNS(*) AS DECIMAL(30, 4)), 2)::DOUBLE)
    ELSE format('{:,}', try_cast(COLUMNS(*) AS BIGINT)) END, ''))) AS cells
