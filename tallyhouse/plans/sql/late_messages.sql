SELECT *, max(transaction_date) OVER (ORDER BY received_at, message_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen,
    (epoch_us(newest_seen) - epoch_us(transaction_date)) // 1000000 AS seconds_behind
FROM (SELECT DISTINCT message_id, received_at, transaction_date FROM transaction_feed
    WHERE transaction_date <= received_at)
QUALIFY transaction_date + INTERVAL 1 HOUR < newest_seen
