SELECT file_name, column_name,
    CASE WHEN bool_and(field_text SIMILAR TO '-?\d{1,18}') THEN 'bigint'
        WHEN bool_and(field_text SIMILAR TO '-?\d+(\.\d+)?') THEN 'double'
        WHEN bool_and(lower(field_text) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(field_text SIMILAR TO '\d{4}-\d\d-\d\d' AND is_real) THEN 'date'
        WHEN bool_and(field_text SIMILAR TO '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?' AND is_real)
        THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(field_text) AS value_count, count(*) - count(field_text) AS null_count
FROM (
    SELECT *, CASE WHEN field_text IS NOT NULL THEN field_text >= '0001'
        AND try_strptime(field_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NOT NULL END AS is_real
    FROM $record_fields)
GROUP BY file_name, column_name
