WITH gone AS (FROM $cascade_delete),
    c AS (FROM $clean_customers ANTI JOIN (FROM gone WHERE table_name = 'customers') USING (id)),
    a AS (FROM $clean_accounts ANTI JOIN (FROM gone WHERE table_name = 'accounts') USING (id)),
    l AS (FROM $clean_loans ANTI JOIN (FROM gone WHERE table_name = 'loans') USING (id)),
    t AS (
        FROM $clean_transactions ANTI JOIN (FROM gone WHERE table_name = 'transactions') USING (id)
), matches (listing, detail, id, dated, listed, shows) AS (
    SELECT 'list_customers', 'customer_profile', id, created_date, true,
        (SELECT count(*) FROM a WHERE a.customer_id = c.id)
    FROM c WHERE status = 'blocked'
    UNION ALL SELECT 'list_accounts', 'account_detail', a.id, opened_date, c.id IS NOT NULL, c.id
    FROM a LEFT JOIN c ON c.id = a.customer_id
    UNION ALL SELECT 'list_loans', 'loan_detail', l.id, start_date, c.id IS NOT NULL, c.id
    FROM l LEFT JOIN c ON c.id = l.customer_id
    UNION ALL
    SELECT 'list_transactions', 'transaction_detail', t.id, transaction_date, a.id IS NOT NULL, c.id
    FROM t LEFT JOIN a ON a.id = t.account_id LEFT JOIN c ON c.id = a.customer_id
    WHERE transaction_date BETWEEN TIMESTAMP '2026-03-15' AND TIMESTAMP '2026-04-15'
), pages AS (
    SELECT *, count(*) OVER (PARTITION BY listing) AS total,
        row_number() OVER (PARTITION BY listing, listed ORDER BY dated DESC NULLS FIRST, id) AS n
    FROM matches QUALIFY listed AND n <= 25
)
SELECT listing AS endpoint, id::VARCHAR AS item, n::INTEGER AS list_position, total AS figure
FROM pages
UNION ALL SELECT detail, id::VARCHAR, NULL, shows FROM pages WHERE shows IS NOT NULL
UNION ALL SELECT 'dashboard_summary', 'total_customers', NULL, count(*) FROM c
UNION ALL SELECT 'dashboard_summary', 'active_accounts', NULL, count(*) FROM a WHERE status = 'active'
UNION ALL SELECT 'dashboard_summary', 'active_loans', NULL, count(*) FROM l WHERE status = 'active'
UNION ALL SELECT 'dashboard_summary', 'transactions_today', NULL, count(*)
FROM t WHERE transaction_date::DATE = DATE '2026-05-11'
UNION ALL SELECT 'transactions_by_day', transaction_date::DATE::VARCHAR AS item, NULL, count(*)
FROM t WHERE transaction_date >= TIMESTAMP '2026-04-11' GROUP BY item
UNION ALL SELECT 'loan_status_distribution', status, NULL, count(*) FROM l GROUP BY status
