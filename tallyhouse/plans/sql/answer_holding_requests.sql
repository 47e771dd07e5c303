WITH asked AS (
    SELECT r.* EXCLUDE (page_limit), v.page_limit, row_offset
    FROM portal_requests r JOIN $validate_requests v USING (request_id)
    WHERE endpoint IN ('list_accounts', 'list_loans') AND error IS NULL
), holdings (endpoint, id, customer_id, status, kind, dated) AS (
    SELECT 'list_accounts', id, customer_id, status, account_type, opened_date FROM $clean_accounts
    UNION ALL SELECT 'list_loans', id, customer_id, status, loan_type, start_date FROM $clean_loans
), matches AS (
    SELECT request_id, h.id, c.id IS NOT NULL AS listed, row_number() OVER (
        PARTITION BY request_id, c.id IS NOT NULL ORDER BY dated DESC NULLS FIRST, h.id) AS n
    FROM asked r JOIN holdings h USING (endpoint)
    LEFT JOIN $clean_customers c ON c.id = h.customer_id
    WHERE (r.customer_id IS NULL OR r.customer_id = h.customer_id)
        AND coalesce(r.kind, '') IN ('', h.kind) AND coalesce(r.status, '') IN ('', h.status)
)
SELECT request_id, count(n) AS total, ceil(count(n) / page_limit)::BIGINT AS total_pages,
    coalesce(string_agg(id, ',' ORDER BY n)
        FILTER (listed AND n > row_offset AND n <= row_offset + page_limit), '') AS ids
FROM asked LEFT JOIN matches USING (request_id)
GROUP BY request_id, page_limit
