SELECT DISTINCT message_id, received_at, account_id,
    trim(transaction_type, ' ') AS transaction_type, amount,
    coalesce(trim(currency, ' '), 'USD') AS currency, transaction_date,
    trim(description, ' ') AS description, trim(status, ' ') AS status,
    trim(reference_id, ' ') AS reference_id
FROM transaction_feed WHERE amount > 0 AND trim(reference_id, ' ') <> ''
