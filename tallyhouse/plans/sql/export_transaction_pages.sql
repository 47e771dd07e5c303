SELECT (n + 99) // 100 AS page, count(*) AS row_count, sum(amount)::DECIMAL(25, 2) AS amount_sum,
    first(id ORDER BY n) AS first_id, first(transaction_date ORDER BY n) AS first_date,
    last(id ORDER BY n) AS last_id, last(transaction_date ORDER BY n) AS last_date
FROM (SELECT *, row_number() OVER (ORDER BY transaction_date DESC NULLS FIRST, id) AS n
    FROM $transactions_with_account)
GROUP BY page
