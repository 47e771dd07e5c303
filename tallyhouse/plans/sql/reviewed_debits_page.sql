WITH matches AS (
    SELECT id FROM $settled_debits WHERE amount BETWEEN 50 AND 5000
        AND transaction_date BETWEEN TIMESTAMP '2025-06-01' AND TIMESTAMP '2026-03-31'
)
SELECT d.*, row_number() OVER (ORDER BY transaction_date DESC, id) AS list_position,
    total, ceil(total / 50)::BIGINT AS total_pages
FROM $transactions_with_account d, (SELECT count(*) AS total FROM matches)
WHERE id IN (FROM matches)
QUALIFY list_position BETWEEN 101 AND 150
