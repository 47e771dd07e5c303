SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date DESC NULLS FIRST, id)::INT
        AS list_position,
    id, account_id, account_number, transaction_type, amount, currency, transaction_date, status,
    description
FROM $transaction_detail QUALIFY list_position <= 50
