SELECT *, (DATE '2026-05-11' - last_transaction_date::DATE)::INT AS idle_days
FROM (
    SELECT id, customer_id, account_number, balance, (
        SELECT max(transaction_date) FROM $clean_transactions
        WHERE account_id = a.id AND transaction_date < TIMESTAMP '2026-05-12'
    ) AS last_transaction_date
    FROM $clean_accounts a WHERE status = 'active')
WHERE last_transaction_date IS NULL OR last_transaction_date < TIMESTAMP '2026-02-10'
