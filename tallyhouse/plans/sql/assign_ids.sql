SELECT *, (SELECT coalesce(max(id), 0) FROM raw_transactions)
    + row_number() OVER (ORDER BY received_at, message_id) AS id
FROM (SELECT DISTINCT * FROM transaction_feed)
