SELECT month_start, currency,
    row_number() OVER (PARTITION BY month_start, currency ORDER BY turnover DESC, customer_id)::INT
        AS list_position,
    customer_id, customer_name, turnover, transaction_count
FROM (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start, currency, customer_id,
        customer_name, sum(amount)::DECIMAL(25, 2) AS turnover, count(*) AS transaction_count
    FROM $transaction_detail WHERE status = 'completed' AND transaction_date IS NOT NULL
    GROUP BY ALL)
QUALIFY list_position <= 10
