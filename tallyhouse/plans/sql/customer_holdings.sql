SELECT * FROM (SELECT id AS customer_id, name AS customer_name FROM $clean_customers)
LEFT JOIN (
    SELECT customer_id, 'account' AS product, id AS product_id, account_type AS product_type,
        status, balance AS amount
    FROM $clean_accounts
    UNION ALL
    SELECT customer_id, 'loan', id, loan_type, status, outstanding_amount FROM $clean_loans
) USING (customer_id)
