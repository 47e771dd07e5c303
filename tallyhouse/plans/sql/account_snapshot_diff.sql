SELECT coalesce(o.id, n.id) AS id,
    CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END
        AS difference,
    CASE WHEN o.id = n.id THEN concat_ws(',',
        if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
        if(o.account_number IS DISTINCT FROM n.account_number, 'account_number', NULL),
        if(o.account_type IS DISTINCT FROM n.account_type, 'account_type', NULL),
        if(o.balance IS DISTINCT FROM n.balance, 'balance', NULL),
        if(o.currency IS DISTINCT FROM n.currency, 'currency', NULL),
        if(o.status IS DISTINCT FROM n.status, 'status', NULL),
        if(o.opened_date IS DISTINCT FROM n.opened_date, 'opened_date', NULL))
    END AS changed_columns,
    o.balance AS old_balance, n.balance AS new_balance
FROM $clean_accounts o FULL JOIN $merge_account_changes n ON o.id = n.id
WHERE changed_columns IS DISTINCT FROM ''
