WITH stored AS $clean_accounts
SELECT *, 'kept' AS origin FROM stored WHERE id NOT IN (SELECT account_id FROM account_changes)
UNION ALL
SELECT account_id, customer_id, trim(account_number, ' '), trim(account_type, ' '), balance,
    coalesce(trim(currency, ' '), 'USD'), trim(status, ' '), opened_date,
    if(account_id IN (SELECT id FROM stored), 'updated', 'inserted')
FROM (SELECT DISTINCT ON (account_id) * FROM account_changes
    ORDER BY changed_at DESC, change_id DESC)
WHERE NOT is_deleted
