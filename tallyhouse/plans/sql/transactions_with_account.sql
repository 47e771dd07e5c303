SELECT * FROM $clean_transactions
JOIN (SELECT id AS account_id, account_number, customer_id FROM $clean_accounts) USING (account_id)
