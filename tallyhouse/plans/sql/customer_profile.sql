SELECT id, name, email, status, coalesce(held.n, 0)::INT AS account_count,
    coalesce(recent.n, 0)::INT AS recent_count, coalesce(held.ids, '') AS account_ids,
    coalesce(recent.ids, '') AS recent_transaction_ids
FROM $clean_customers
LEFT JOIN (SELECT customer_id, count(*), string_agg(id, ',' ORDER BY list_position)
    FROM $customer_accounts GROUP BY customer_id) held (id, n, ids) USING (id)
LEFT JOIN (SELECT customer_id, count(*), string_agg(id, ',' ORDER BY list_position)
    FROM $recent_transactions GROUP BY customer_id) recent (id, n, ids) USING (id)
