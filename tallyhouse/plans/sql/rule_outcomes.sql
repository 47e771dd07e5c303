-- One row for each row and rule, over the tables customers, accounts, transactions and loans.
SELECT suite, o[1] AS rule, o[2] AS column_name, id, o[3] AS missing, o[4] AS broken
FROM (
    SELECT 'customers_suite' AS suite, id, unnest([
        ('row_count', '*', false, false),
        ('not_null', 'email', email IS NULL, email IS NULL),
        ('not_null', 'name', name IS NULL, name IS NULL),
        ('in_set', 'status', status IS NULL, status NOT IN ('active', 'inactive', 'blocked')),
        ('between', 'date_of_birth', date_of_birth IS NULL, date_of_birth > DATE '2026-05-11'),
        ('unique', 'email', email IS NULL, copies > 1),
        ('regex', 'phone', phone IS NULL, phone NOT SIMILAR TO '\d{7,15}')]) AS o
    FROM (SELECT *, count(email) OVER (PARTITION BY email) AS copies FROM customers)
    UNION ALL
    SELECT 'accounts_suite', id, unnest([
        ('row_count', '*', false, false),
        ('not_null', 'account_number', account_number IS NULL, account_number IS NULL),
        ('in_set', 'account_type', account_type IS NULL,
            account_type NOT IN ('savings', 'current', 'fixed_deposit')),
        ('in_set', 'status', status IS NULL, status NOT IN ('active', 'dormant', 'closed')),
        ('between', 'balance', balance IS NULL, balance < 0),
        ('unique', 'account_number', account_number IS NULL, copies > 1)])
    FROM (SELECT *, count(account_number) OVER (PARTITION BY account_number) AS copies
        FROM accounts)
    UNION ALL
    SELECT 'transactions_suite', id, unnest([
        ('row_count', '*', false, false),
        ('between', 'amount', amount IS NULL, amount < 0.01),
        ('in_set', 'transaction_type', transaction_type IS NULL,
            transaction_type NOT IN ('credit', 'debit', 'transfer')),
        ('in_set', 'status', status IS NULL,
            status NOT IN ('completed', 'pending', 'failed', 'reversed')),
        ('between', 'transaction_date', transaction_date IS NULL,
            transaction_date > TIMESTAMP '2026-05-11 23:59:59'),
        ('unique', 'reference_id', reference_id IS NULL, copies > 1),
        ('not_null', 'account_id', account_id IS NULL, account_id IS NULL)])
    FROM (SELECT *, count(reference_id) OVER (PARTITION BY reference_id) AS copies
        FROM transactions)
    UNION ALL
    SELECT 'loans_suite', id, unnest([
        ('row_count', '*', false, false),
        ('between', 'interest_rate', interest_rate IS NULL, interest_rate NOT BETWEEN 1 AND 30),
        ('between', 'principal_amount', principal_amount IS NULL, principal_amount < 0.01),
        ('not_null', 'outstanding_amount', outstanding_amount IS NULL, outstanding_amount IS NULL),
        ('in_set', 'status', status IS NULL,
            status NOT IN ('active', 'closed', 'defaulted', 'restructured')),
        ('in_set', 'loan_type', loan_type IS NULL,
            loan_type NOT IN ('home', 'personal', 'auto', 'education')),
        ('pair_greater', 'end_date', end_date IS NULL, end_date <= start_date),
        ('not_null', 'loan_duration_days', loan_duration_days IS NULL, loan_duration_days IS NULL)])
    FROM loans)
