WITH asked AS (
    SELECT r.* EXCLUDE (page_limit), v.page_limit, row_offset,
        account_id IN (SELECT id FROM $clean_accounts) AS listed
    FROM portal_requests r JOIN $validate_requests v USING (request_id)
    WHERE endpoint = 'list_transactions' AND account_id IS NOT NULL AND error IS NULL
), matches AS (
    SELECT request_id, t.id, row_number() OVER (
        PARTITION BY request_id ORDER BY transaction_date DESC NULLS FIRST, t.id) AS n
    FROM asked r JOIN $clean_transactions t USING (account_id)
    WHERE coalesce(kind, '') IN ('', transaction_type) AND coalesce(r.status, '') IN ('', t.status)
        AND (coalesce(from_date, '') = '' OR transaction_date >= try_cast(from_date AS TIMESTAMP))
        AND (coalesce(to_date, '') = '' OR transaction_date <= try_cast(to_date AS TIMESTAMP))
        AND (coalesce(min_amount, '') = '' OR amount >= try_cast(min_amount AS DECIMAL(15, 2)))
        AND (coalesce(max_amount, '') = '' OR amount <= try_cast(max_amount AS DECIMAL(15, 2)))
)
SELECT request_id, count(n) AS total, ceil(count(n) / page_limit)::BIGINT AS total_pages,
    coalesce(string_agg(id, ',' ORDER BY n)
        FILTER (listed AND n > row_offset AND n <= row_offset + page_limit), '') AS transaction_ids
FROM asked LEFT JOIN matches USING (request_id)
GROUP BY request_id, page_limit
