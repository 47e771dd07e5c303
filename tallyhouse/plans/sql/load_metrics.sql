SELECT table_name, rows_read, rows_written, rows_read - rows_written AS rows_dropped,
    coalesce(money, 0)::DECIMAL(25, 2) AS money_written
FROM (
    SELECT 'customers', (SELECT count(*) FROM raw_customers), count(*), 0 FROM $clean_customers
    UNION ALL
    SELECT 'accounts', (SELECT count(*) FROM raw_accounts), count(*), sum(balance)
    FROM $clean_accounts
    UNION ALL
    SELECT 'transactions', (SELECT count(*) FROM raw_transactions), count(*), sum(amount)
    FROM $clean_transactions
    UNION ALL
    SELECT 'loans', count(*), count(*), sum(principal_amount) FROM raw_loans
) figures (table_name, rows_read, rows_written, money)
