SELECT * REPLACE (
    CASE status_code WHEN 1 THEN 'active' WHEN 2 THEN 'inactive' WHEN 3 THEN 'blocked'
        ELSE status_code::VARCHAR END AS status_code)
FROM raw_customers
