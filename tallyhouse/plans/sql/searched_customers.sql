SELECT * FROM $clean_customers WHERE lower(name) LIKE '%ar%o_%' OR lower(email) LIKE '%ar%o_%'
