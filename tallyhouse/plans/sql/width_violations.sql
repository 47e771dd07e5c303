SELECT table_name, id, c[1] AS constraint_name, 'WIDTH_VIOLATION' AS code,
    length(c[2])::INT AS value_length
FROM (
    SELECT 'customers' AS table_name, id, unnest([('name', name, 100), ('email', email, 150),
        ('phone', phone, 20), ('status', status, 20)]) AS c
    FROM $clean_customers
    UNION ALL
    SELECT 'accounts', id, unnest([('account_number', account_number, 20),
        ('account_type', account_type, 20), ('currency', currency, 3), ('status', status, 20)])
    FROM $clean_accounts
    UNION ALL
    SELECT 'transactions', id, unnest([('transaction_type', transaction_type, 20),
        ('currency', currency, 3), ('description', description, 255), ('status', status, 20),
        ('reference_id', reference_id, 50)])
    FROM $clean_transactions
    UNION ALL
    SELECT 'loans', id, unnest([('loan_type', loan_type, 30), ('status', status, 20)])
    FROM $clean_loans)
WHERE length(c[2]) > c[3]
