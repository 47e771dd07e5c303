WITH changes AS (FROM $upsert_transactions WHERE outcome <> 'unchanged'),
versions AS (
    SELECT s.transaction_date, s.amount, true AS was_there, c.stored_id IS NULL AS is_there
    FROM $clean_transactions s LEFT JOIN changes c ON c.stored_id = s.id
    UNION ALL SELECT transaction_date, amount, false, true FROM changes
)
SELECT coalesce(strftime(transaction_date, '%Y-%m'), 'unknown') AS month_key,
    count(*) FILTER (was_there) AS rows_before, count(*) FILTER (is_there) AS rows_after,
    coalesce(sum(amount) FILTER (is_there), 0)::DECIMAL(25, 2) AS amount_after,
    bool_or(was_there <> is_there) AS rewritten
FROM versions GROUP BY month_key
