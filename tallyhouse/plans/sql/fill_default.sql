SELECT * REPLACE (coalesce(currency, 'USD') AS currency) FROM raw_accounts
