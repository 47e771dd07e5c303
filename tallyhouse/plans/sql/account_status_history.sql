WITH states (account_id, status, valid_from) AS (
    SELECT id, status, NULL::TIMESTAMP FROM $clean_accounts
    UNION ALL
    SELECT account_id, if(is_deleted, 'deleted', trim(status, ' ')), changed_at
    FROM (SELECT DISTINCT ON (account_id, changed_at) * FROM account_changes
        ORDER BY change_id DESC)
), starts AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER in_time = 1 OR status IS DISTINCT FROM lag(status) OVER in_time
)
SELECT account_id, (row_number() OVER periods)::INT AS period_number, status, valid_from,
    lead(valid_from) OVER periods AS valid_to
FROM starts WINDOW periods AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
