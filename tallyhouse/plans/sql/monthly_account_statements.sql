SELECT * EXCLUDE (closing), (closing - money_in + money_out)::DECIMAL(25, 2) AS opening_total,
    closing::DECIMAL(25, 2) AS closing_total
FROM (
    SELECT account_id, currency, date_trunc('month', transaction_date)::DATE AS month_start,
        account_number, count(*) AS transaction_count,
        sum(if(transaction_type = 'credit', amount, 0))::DECIMAL(25, 2) AS money_in,
        sum(if(transaction_type = 'credit', 0, amount))::DECIMAL(25, 2) AS money_out,
        sum(money_in - money_out) OVER (PARTITION BY account_id, currency ORDER BY month_start)
            AS closing
    FROM $transactions_with_account WHERE status = 'completed' AND transaction_date IS NOT NULL
    GROUP BY 1, 2, 3, 4)
