SELECT record_id, file_name, entity, names,
    [nullif(CASE WHEN t LIKE '"%' THEN replace(t[2:-2], '""', '"') ELSE t END, '') FOR t IN tokens]
        AS fields
FROM (
    SELECT *, string_split(header, ',') AS names,
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS tokens
    FROM csv_records)
WHERE regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)+')
    AND len(tokens) = len(names)
