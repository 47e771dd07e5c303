WITH cells AS (
    SELECT 'customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'accounts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_accounts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'transactions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_transactions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'loans', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_loans)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name[5:] AS table_name, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns c WHERE starts_with(c.table_name, 'raw_')
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
    row_count - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (cell <> trim(cell, ' ')) END AS padded_count,
    CASE WHEN is_text THEN min(length(cell))::INT END AS min_length,
    CASE WHEN is_text THEN max(length(cell))::INT END AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
