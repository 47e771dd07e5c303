SELECT account_id, account_number, customer_id, count(transaction_id) AS transaction_count,
    coalesce(sum(amount) FILTER (transaction_type = 'credit'), 0)::DECIMAL(25, 2) AS total_credits,
    coalesce(sum(amount) FILTER (transaction_type = 'debit'), 0)::DECIMAL(25, 2) AS total_debits,
    max(transaction_date) AS last_transaction_date
FROM $account_activity GROUP BY account_id, account_number, customer_id
