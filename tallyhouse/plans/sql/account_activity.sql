SELECT * FROM (SELECT id AS account_id, account_number, customer_id FROM $clean_accounts)
LEFT JOIN (
    SELECT account_id, id AS transaction_id, transaction_type, amount, transaction_date
    FROM $clean_transactions
) USING (account_id)
