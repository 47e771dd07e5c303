SELECT *, 12 * monthly_instalments / nullif(credits_12_months, 0) AS burden
FROM (
    SELECT debts.*, total_balance, coalesce((
        SELECT sum(amount) FROM $transactions_with_account t
        WHERE t.customer_id = c.id AND transaction_type = 'credit' AND t.status = 'completed'
            AND transaction_date::DATE BETWEEN DATE '2025-05-12' AND DATE '2026-05-11'
    ), 0)::DECIMAL(25, 2) AS credits_12_months
    FROM $customer_summary c JOIN (
        SELECT customer_id, count(*) AS active_loans,
            coalesce(sum(outstanding_amount), 0)::DECIMAL(25, 2) AS outstanding_sum,
            coalesce(sum(emi_amount), 0)::DECIMAL(25, 2) AS monthly_instalments
        FROM $clean_loans WHERE status = 'active' GROUP BY customer_id
    ) debts ON debts.customer_id = c.id)
