SELECT id, lag(id) OVER alike AS previous_id, account_id, amount, currency,
    (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER alike)) // 1000000
        AS gap_seconds
FROM $clean_transactions
WHERE status = 'completed'
    AND COLUMNS(['account_id', 'transaction_type', 'transaction_date']) IS NOT NULL
WINDOW alike AS (
    PARTITION BY account_id, transaction_type, amount, currency ORDER BY transaction_date, id)
QUALIFY transaction_date <= lag(transaction_date) OVER alike + INTERVAL 120 SECOND
