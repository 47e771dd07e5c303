WITH rejected AS $rejection_codes,
customers AS (FROM $clean_customers
    WHERE id NOT IN (SELECT id FROM rejected WHERE table_name = 'customers')),
accounts AS (FROM $clean_accounts
    WHERE id NOT IN (SELECT id FROM rejected WHERE table_name = 'accounts')),
transactions AS (FROM $clean_transactions
    WHERE id NOT IN (SELECT id FROM rejected WHERE table_name = 'transactions')),
loans AS (FROM $clean_loans WHERE id NOT IN (SELECT id FROM rejected WHERE table_name = 'loans'))
SELECT run_label, suite, category, count(*) AS rules_evaluated,
    count(*) FILTER (NOT success) AS rules_failed, sum(unexpected_count)::BIGINT AS unexpected_count
FROM (SELECT 'dq_bad' AS run_label, * FROM $loaded_rule_results
    UNION ALL SELECT 'dq_good', * FROM $rule_results)
GROUP BY run_label, suite, category
