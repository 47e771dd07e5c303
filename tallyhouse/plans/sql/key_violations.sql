SELECT DISTINCT table_name, id, column_name AS constraint_name, 'DUPLICATE_ENTRY' AS code,
    count(key_value) OVER (PARTITION BY table_name, column_name, key_value) AS occurrences
FROM (
    SELECT table_name, column_name, id, key_value FROM $business_keys
    UNION ALL SELECT table_name, 'id', id, id::VARCHAR FROM $business_keys
    UNION ALL SELECT 'loans', 'id', id, id::VARCHAR FROM raw_loans)
QUALIFY occurrences > 1
