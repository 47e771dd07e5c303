SELECT m.reference_id, message_id,
    CASE WHEN s.id IS NULL THEN 'inserted'
        WHEN (s.account_id, s.transaction_type, s.amount, s.currency, s.transaction_date,
                s.description, s.status)
            IS NOT DISTINCT FROM (m.account_id, m.transaction_type, m.amount, m.currency,
                m.transaction_date, m.description, m.status)
        THEN 'unchanged' ELSE 'updated' END AS outcome,
    s.id AS stored_id, m.* EXCLUDE (reference_id, message_id, received_at)
FROM $last_postings m LEFT JOIN $clean_transactions s ON s.reference_id = m.reference_id
