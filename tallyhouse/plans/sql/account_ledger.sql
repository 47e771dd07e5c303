SELECT id, account_id, currency, transaction_date, status,
    row_number() OVER so_far AS entry_number,
    if(transaction_type = 'credit', amount, -amount) AS signed_amount,
    (sum(if(status = 'completed', signed_amount, 0)) OVER so_far)::DECIMAL(25, 2) AS running_total
FROM $clean_transactions WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW so_far AS (PARTITION BY account_id, currency ORDER BY transaction_date, id)
