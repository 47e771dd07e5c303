SELECT DISTINCT id, account_id, trim(transaction_type, ' ') AS transaction_type, amount,
    coalesce(trim(currency, ' '), 'USD') AS currency, transaction_date,
    trim(description, ' ') AS description, trim(status, ' ') AS status,
    trim(reference_id, ' ') AS reference_id
FROM raw_transactions
WHERE id IN (SELECT min(id) FROM raw_transactions WHERE amount > 0 GROUP BY trim(reference_id, ' '))
