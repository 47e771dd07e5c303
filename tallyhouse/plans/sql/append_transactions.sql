WITH stored AS $clean_transactions
SELECT (SELECT coalesce(max(id), 0) FROM stored)
    + row_number() OVER (ORDER BY received_at, message_id) AS id, m.* EXCLUDE (received_at)
FROM (SELECT DISTINCT ON (reference_id) * FROM $feed_postings ORDER BY received_at, message_id) m
ANTI JOIN stored USING (reference_id)
