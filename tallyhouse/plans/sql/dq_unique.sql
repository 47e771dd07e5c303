SELECT table_name, column_name, count(id) AS element_count,
    count(id) - count(key_value) AS missing_count,
    count(DISTINCT key_value) FILTER (copies > 1) AS repeated_values,
    count(*) FILTER (copies > 1) AS unexpected_count, unexpected_count = 0 AS success
FROM (VALUES ('customers', 'email'), ('accounts', 'account_number'),
    ('transactions', 'reference_id')) checked (table_name, column_name)
LEFT JOIN (
    SELECT *, count(key_value) OVER (PARTITION BY table_name, key_value) AS copies
    FROM $business_keys
) USING (table_name, column_name)
GROUP BY table_name, column_name
