WITH matches AS (SELECT id FROM $clean_loans WHERE status = 'active' AND loan_type = 'home')
SELECT d.* EXCLUDE (repayment_percentage),
    row_number() OVER (ORDER BY start_date DESC NULLS FIRST, id) AS list_position,
    total, ceil(total / 25)::BIGINT AS total_pages
FROM $loan_detail d, (SELECT count(*) AS total FROM matches)
WHERE id IN (FROM matches)
QUALIFY list_position <= 25
