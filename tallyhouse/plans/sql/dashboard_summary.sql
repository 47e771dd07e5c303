SELECT (SELECT count(*) FROM $clean_customers) AS total_customers,
    (SELECT count(*) FILTER (status = 'active') FROM $clean_accounts) AS active_accounts,
    (SELECT count(*) FROM $filter_on_day) AS transactions_today,
    (SELECT count(*) FILTER (status = 'active') FROM $clean_loans) AS active_loans
