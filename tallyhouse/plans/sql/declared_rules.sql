SELECT suite, split_part(declared, '/', 1) AS rule, split_part(declared, '/', 2) AS column_name,
    CASE WHEN column_name = 'loan_duration_days' THEN 'computed_fields'
        WHEN rule IN ('in_set', 'pair_greater') THEN 'referential_integrity'
        WHEN rule = 'between' THEN 'value_range'
        WHEN rule = 'unique' THEN 'uniqueness'
        WHEN rule = 'regex' THEN 'format'
        ELSE rule END AS category,
    fewest, most
FROM (
    SELECT suite, fewest, most, unnest(['row_count/*'] || rules) AS declared FROM (VALUES
        ('customers_suite', 9000, 11000, ['not_null/email', 'not_null/name', 'in_set/status',
            'between/date_of_birth', 'unique/email', 'regex/phone']),
        ('accounts_suite', 22000, 28000, ['not_null/account_number', 'in_set/account_type',
            'in_set/status', 'between/balance', 'unique/account_number']),
        ('transactions_suite', 450000, 550000, ['between/amount', 'in_set/transaction_type',
            'in_set/status', 'between/transaction_date', 'unique/reference_id',
            'not_null/account_id']),
        ('loans_suite', 7000, 9000, ['between/interest_rate', 'between/principal_amount',
            'not_null/outstanding_amount', 'in_set/status', 'in_set/loan_type',
            'pair_greater/end_date', 'not_null/loan_duration_days'])
    ) suites (suite, fewest, most, rules))
