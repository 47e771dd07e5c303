SELECT transaction_date::DATE AS transaction_day, count(*) AS transaction_count
FROM $filter_trailing_days GROUP BY transaction_day
