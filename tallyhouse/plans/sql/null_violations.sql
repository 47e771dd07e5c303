SELECT table_name, id, constraint_name, 'NOT_NULL_VIOLATION' AS code
FROM (
    SELECT 'customers' AS table_name, id,
        COLUMNS(['name', 'email', 'phone', 'date_of_birth', 'status']) IS NULL
    FROM $clean_customers
    UNION ALL BY NAME
    SELECT 'accounts' AS table_name, id, COLUMNS(['customer_id', 'account_number', 'account_type',
        'balance', 'status', 'opened_date']) IS NULL
    FROM $clean_accounts
    UNION ALL BY NAME
    SELECT 'transactions' AS table_name, id,
        COLUMNS(['account_id', 'transaction_type', 'amount', 'transaction_date', 'status']) IS NULL
    FROM $clean_transactions
    UNION ALL BY NAME
    SELECT 'loans' AS table_name, id, COLUMNS(['customer_id', 'loan_type', 'principal_amount',
        'outstanding_amount', 'interest_rate', 'start_date', 'end_date', 'status']) IS NULL
    FROM $clean_loans
) UNPIVOT (broken FOR constraint_name IN (COLUMNS(* EXCLUDE (table_name, id))))
WHERE broken
