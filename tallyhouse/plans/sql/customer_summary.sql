SELECT *, (total_balance * greatest(1, total_loans))::DECIMAL(35, 2) AS total_balance_fanout
FROM (
    SELECT id, name, email, status,
        (SELECT count(*) FROM $clean_accounts WHERE customer_id = c.id) AS total_accounts,
        (SELECT count(*) FROM raw_loans WHERE customer_id = c.id) AS total_loans,
        coalesce((SELECT sum(balance) FROM $clean_accounts WHERE customer_id = c.id), 0)
            ::DECIMAL(25, 2) AS total_balance
    FROM $clean_customers c)
