SELECT table_name, id, constraint_name, 'CHECK_VIOLATION' AS code
FROM (
    SELECT 'customers' AS table_name, id,
        c.status IN ('active', 'inactive', 'blocked') AS status,
        c.date_of_birth < DATE '2026-05-11' AS date_of_birth
    FROM $clean_customers c
    UNION ALL BY NAME
    SELECT 'accounts' AS table_name, id,
        a.account_type IN ('savings', 'current', 'fixed_deposit') AS account_type,
        a.status IN ('active', 'dormant', 'closed') AS status,
        NOT (a.account_type = 'savings' AND a.balance < 0) AS balance
    FROM $clean_accounts a
    UNION ALL BY NAME
    SELECT 'transactions' AS table_name, id,
        t.transaction_type IN ('credit', 'debit', 'transfer') AS transaction_type,
        t.status IN ('completed', 'pending', 'failed', 'reversed') AS status,
        t.amount > 0 AS amount,
        t.transaction_date <= TIMESTAMP '2026-05-11 23:59:59' AS transaction_date
    FROM $clean_transactions t
    UNION ALL BY NAME
    SELECT 'loans' AS table_name, id,
        l.loan_type IN ('home', 'personal', 'auto', 'education') AS loan_type,
        l.status IN ('active', 'closed', 'defaulted', 'restructured') AS status,
        l.principal_amount > 0 AS principal_amount,
        l.outstanding_amount >= 0 AS outstanding_amount,
        l.interest_rate BETWEEN 1 AND 30 AS interest_rate,
        l.end_date > l.start_date AS end_date
    FROM $clean_loans l
) UNPIVOT (holds FOR constraint_name IN (COLUMNS(* EXCLUDE (table_name, id))))
WHERE NOT holds
