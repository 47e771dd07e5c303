SELECT * FROM $transactions_with_account
JOIN (SELECT id AS customer_id, name AS customer_name FROM $clean_customers) USING (customer_id)
