SELECT DISTINCT id, customer_id, trim(account_number, ' ') AS account_number,
    trim(account_type, ' ') AS account_type, balance,
    coalesce(trim(currency, ' '), 'USD') AS currency, trim(status, ' ') AS status, opened_date
FROM raw_accounts
WHERE id IN (SELECT min(id) FROM raw_accounts GROUP BY trim(account_number, ' '))
