WITH customers AS $clean_customers, accounts AS $clean_accounts,
    transactions AS $clean_transactions, loans AS $clean_loans
SELECT * FROM $rule_results
