SELECT 'customers' AS table_name, id, id AS customer_id FROM $clean_customers
UNION ALL SELECT 'accounts', id, customer_id FROM $account_detail
UNION ALL SELECT 'transactions', id, customer_id FROM $transaction_detail
UNION ALL SELECT 'loans', id, customer_id FROM $loan_detail
