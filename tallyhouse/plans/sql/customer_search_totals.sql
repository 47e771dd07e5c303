SELECT *, (
    SELECT count(*) FROM $clean_customers c
    WHERE s.status IN ('', c.status)
        AND (lower(name) LIKE '%' || lower(search_term) || '%' ESCAPE '\'
            OR lower(email) LIKE '%' || lower(search_term) || '%' ESCAPE '\')) AS total
FROM (
    SELECT search_term, coalesce(status, '') AS status, count(*) AS request_count
    FROM portal_requests WHERE endpoint = 'list_customers' AND search_term <> '' GROUP BY 1, 2
) s
