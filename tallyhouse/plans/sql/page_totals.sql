WITH offered (list_name, statuses, kinds) AS (VALUES
    ('customers', ['any', 'active', 'inactive', 'blocked'], ['any']),
    ('accounts', ['any', 'active', 'dormant', 'closed'],
        ['any', 'savings', 'current', 'fixed_deposit']),
    ('transactions', ['any', 'completed', 'pending', 'failed', 'reversed'],
        ['any', 'credit', 'debit', 'transfer']),
    ('loans', ['any', 'active', 'closed', 'defaulted', 'restructured'],
        ['any', 'home', 'personal', 'auto', 'education'])
), listed (list_name, status, kind) AS (
    SELECT 'customers', status, NULL FROM $clean_customers
    UNION ALL SELECT 'accounts', status, account_type FROM $clean_accounts
    UNION ALL SELECT 'transactions', status, transaction_type FROM $clean_transactions
    UNION ALL SELECT 'loans', status, loan_type FROM $clean_loans
), choices AS (
    SELECT list_name, status_filter, type_filter
    FROM offered, unnest(statuses) s (status_filter), unnest(kinds) k (type_filter)
)
SELECT c.list_name, status_filter, type_filter,
    count(l.list_name) FILTER (status_filter IN ('any', status) AND type_filter IN ('any', kind))
        AS total,
    ceil(total / 25)::BIGINT AS total_pages
FROM choices c LEFT JOIN listed l ON l.list_name = c.list_name
GROUP BY c.list_name, status_filter, type_filter
