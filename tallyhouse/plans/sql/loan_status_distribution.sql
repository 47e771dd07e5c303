SELECT status, count(*) AS loan_count,
    ((200 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()))::INT AS share_percent,
    row_number() OVER (ORDER BY count(*) DESC, status NULLS LAST)::INT AS list_position
FROM $clean_loans GROUP BY status
