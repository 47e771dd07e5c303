SELECT table_name, id, string_agg(code, ',' ORDER BY code) AS codes
FROM $rejection_codes GROUP BY table_name, id
