SELECT DISTINCT ON (message_id) message_id, m.account_id, received_at, change_id,
    CASE WHEN is_deleted THEN 'deleted' WHEN change_id IS NOT NULL THEN trim(c.status, ' ')
        WHEN a.id IS NOT NULL THEN a.status ELSE 'unknown' END AS account_status
FROM transaction_feed m
LEFT JOIN account_changes c ON c.account_id = m.account_id AND changed_at <= received_at
LEFT JOIN $clean_accounts a ON a.id = m.account_id
ORDER BY changed_at DESC, change_id DESC
