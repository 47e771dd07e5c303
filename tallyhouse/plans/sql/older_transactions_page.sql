SELECT *, row_number() OVER (ORDER BY transaction_date DESC NULLS FIRST, id) AS list_position
FROM $clean_transactions QUALIFY list_position BETWEEN 3901 AND 4000
