WITH cells AS (
    SELECT 'stg_transactions' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_articles', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_articles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_weather', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_weather)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    count(cells.column_name) - count(cell) AS null_count,
    count(DISTINCT if(data_type = 'DOUBLE' AND cell IN ('-0.0', '-nan'), cell[2:], cell))
        AS distinct_count,
    if(data_type = 'VARCHAR', count(*) FILTER (cell = ''), NULL) AS empty_count,
    if(data_type = 'VARCHAR', max(length(cell)), NULL) AS max_length
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE starts_with(table_name, 'stg_')
GROUP BY table_name, column_name, data_type
