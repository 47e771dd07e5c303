SELECT 'accounts' AS table_name, id, 'customer_id' AS link, 'customers' AS parent_table,
    customer_id AS parent_id
FROM $clean_accounts
UNION ALL SELECT 'loans', id, 'customer_id', 'customers', customer_id FROM raw_loans
UNION ALL SELECT 'transactions', id, 'account_id', 'accounts', account_id FROM $clean_transactions
