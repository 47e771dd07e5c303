SELECT * EXCLUDE (customer_name, customer_email),
    row_number() OVER (PARTITION BY customer_id ORDER BY opened_date DESC NULLS FIRST, id)
        AS list_position
FROM $account_detail
