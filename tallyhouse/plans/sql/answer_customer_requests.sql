WITH asked AS (
    SELECT r.* EXCLUDE (page_limit), v.page_limit, row_offset
    FROM portal_requests r JOIN $validate_requests v USING (request_id)
    WHERE endpoint = 'list_customers' AND error IS NULL
), matches AS (
    SELECT request_id, c.id, row_number() OVER (
        PARTITION BY request_id ORDER BY created_date DESC NULLS FIRST, c.id) AS n
    FROM asked r, $clean_customers c
    WHERE coalesce(r.status, '') IN ('', c.status)
        AND (coalesce(search_term, '') = ''
            OR lower(name) LIKE '%' || lower(search_term) || '%' ESCAPE '\'
            OR lower(email) LIKE '%' || lower(search_term) || '%' ESCAPE '\')
)
SELECT request_id, count(n) AS total, ceil(count(n) / page_limit)::BIGINT AS total_pages,
    coalesce(string_agg(id, ',' ORDER BY n)
        FILTER (n > row_offset AND n <= row_offset + page_limit), '') AS customer_ids
FROM asked LEFT JOIN matches USING (request_id)
GROUP BY request_id, page_limit
