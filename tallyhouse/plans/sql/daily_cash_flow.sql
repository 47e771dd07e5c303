WITH counted AS (
    SELECT *, transaction_date::DATE AS flow_day FROM $clean_transactions
    WHERE status = 'completed' AND flow_day BETWEEN DATE '2024-05-12' AND DATE '2026-05-11'
), calendar AS (
    SELECT currency, DATE '2024-05-12' + n::INT AS flow_day
    FROM (SELECT DISTINCT currency FROM counted), range(730) days (n)
)
SELECT currency, flow_day, count(id) AS transaction_count,
    sum(if(transaction_type = 'credit', amount, 0))::DECIMAL(25, 2) AS money_in,
    coalesce(sum(if(transaction_type = 'credit', 0, amount)), 0)::DECIMAL(25, 2) AS money_out,
    (sum(money_in - money_out) OVER (PARTITION BY currency ORDER BY flow_day ROWS 29 PRECEDING))
        ::DECIMAL(25, 2) AS net_30_days
FROM calendar LEFT JOIN counted USING (currency, flow_day) GROUP BY currency, flow_day
