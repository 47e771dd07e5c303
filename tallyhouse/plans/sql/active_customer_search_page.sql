SELECT *, row_number() OVER (ORDER BY created_date DESC NULLS FIRST, id) AS list_position,
    count(*) OVER () AS total, ceil(total / 25)::BIGINT AS total_pages
FROM $searched_customers WHERE status = 'active'
QUALIFY list_position BETWEEN 26 AND 50
