WITH customers AS $clean_customers, accounts AS $clean_accounts,
    transactions AS $clean_transactions, loans AS $clean_loans
SELECT suite, rule, column_name, category, id
FROM $declared_rules JOIN $rule_outcomes USING (suite, rule, column_name) WHERE broken
