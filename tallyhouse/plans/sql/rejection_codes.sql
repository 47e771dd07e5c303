WITH own AS (
    SELECT table_name, id, code FROM $null_violations
    UNION SELECT table_name, id, code FROM $check_violations
    UNION SELECT table_name, id, code FROM $width_violations
), good_customers AS (
    SELECT id FROM $clean_customers EXCEPT SELECT id FROM own WHERE table_name = 'customers'
), good_accounts AS (
    SELECT id FROM $clean_accounts WHERE customer_id IN (FROM good_customers)
    EXCEPT SELECT id FROM own WHERE table_name = 'accounts'
)
SELECT * FROM own
UNION ALL SELECT table_name, id, 'DUPLICATE_ENTRY' FROM $dedupe_audit
UNION ALL
SELECT DISTINCT 'transactions', id, if(amount IS NULL, 'NOT_NULL_VIOLATION', 'CHECK_VIOLATION')
FROM raw_transactions WHERE amount IS NULL OR amount <= 0
UNION ALL SELECT 'accounts', id, 'FOREIGN_KEY_VIOLATION' FROM $clean_accounts
WHERE customer_id IS NOT NULL AND customer_id NOT IN (FROM good_customers)
UNION ALL SELECT 'loans', id, 'FOREIGN_KEY_VIOLATION' FROM raw_loans
WHERE customer_id IS NOT NULL AND customer_id NOT IN (FROM good_customers)
UNION ALL SELECT 'transactions', id, 'FOREIGN_KEY_VIOLATION' FROM $clean_transactions
WHERE account_id IS NOT NULL AND account_id NOT IN (FROM good_accounts)
