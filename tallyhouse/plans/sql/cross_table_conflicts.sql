WITH blocked AS (SELECT id FROM $clean_customers WHERE status = 'blocked'),
postings AS (
    SELECT t.*, a.opened_date, a.currency AS account_currency
    FROM $clean_transactions t JOIN $clean_accounts a ON a.id = t.account_id
)
SELECT 'transactions' AS table_name, id, 'before_opening' AS conflict, account_id AS parent_id
FROM postings WHERE transaction_date < opened_date::TIMESTAMP
UNION ALL SELECT 'transactions', id, 'other_currency', account_id
FROM postings WHERE currency <> account_currency
UNION ALL SELECT 'accounts', id, 'blocked_owner', customer_id
FROM $clean_accounts WHERE status = 'active' AND customer_id IN (FROM blocked)
UNION ALL SELECT 'loans', id, 'blocked_owner', customer_id
FROM $clean_loans WHERE status = 'active' AND customer_id IN (FROM blocked)
