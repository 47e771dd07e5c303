SELECT DISTINCT ON (reference_id) * FROM $feed_postings ORDER BY received_at DESC, message_id DESC
