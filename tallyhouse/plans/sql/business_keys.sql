SELECT 'customers' AS table_name, 'email' AS column_name, id, trim(email, ' ') AS key_value,
    true AS loadable
FROM raw_customers
UNION ALL SELECT 'accounts', 'account_number', id, trim(account_number, ' '), true FROM raw_accounts
UNION ALL SELECT 'transactions', 'reference_id', id, trim(reference_id, ' '), amount > 0
FROM raw_transactions
