SELECT month_start, currency, fate, count(*) AS row_count,
    coalesce(sum(amount), 0)::DECIMAL(25, 2) AS amount_sum
FROM (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start,
        coalesce(trim(currency, ' '), 'USD') AS currency, amount,
        CASE WHEN row_number() OVER (PARTITION BY id) > 1 THEN 'repeated'
            WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
            WHEN id NOT IN (SELECT id FROM $clean_transactions) THEN 'duplicate_reference'
            WHEN account_id IN (SELECT id FROM $clean_accounts) THEN 'loaded'
            ELSE 'loaded_orphan' END AS fate
    FROM raw_transactions)
GROUP BY month_start, currency, fate
