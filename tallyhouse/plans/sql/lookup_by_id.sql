WITH asked AS (
    SELECT request_id, endpoint, endpoint[5:] AS entity,
        CASE endpoint WHEN 'get_customer' THEN customer_id WHEN 'get_account' THEN account_id
            WHEN 'get_transaction' THEN transaction_id ELSE loan_id END AS wanted_id
    FROM portal_requests
    WHERE endpoint IN ('get_customer', 'get_account', 'get_transaction', 'get_loan')
)
SELECT request_id, endpoint, wanted_id, c.id IS NOT NULL AS found, c.id AS customer_id,
    c.name AS customer_name, CASE WHEN c.id IS NULL THEN upper(entity) || '_NOT_FOUND' END AS code
FROM asked
LEFT JOIN $owned_rows o ON o.table_name = entity || 's' AND o.id = wanted_id
LEFT JOIN $clean_customers c ON c.id = o.customer_id
