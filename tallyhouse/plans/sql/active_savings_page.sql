WITH matches AS (
    SELECT id FROM $clean_accounts WHERE status = 'active' AND account_type = 'savings'
)
SELECT d.*, row_number() OVER (ORDER BY opened_date DESC NULLS FIRST, id) AS list_position,
    total, ceil(total / 25)::BIGINT AS total_pages
FROM $account_detail d, (SELECT count(*) AS total FROM matches)
WHERE id IN (FROM matches)
QUALIFY list_position BETWEEN 26 AND 50
