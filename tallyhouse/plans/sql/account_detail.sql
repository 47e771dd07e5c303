SELECT * FROM $clean_accounts
JOIN (SELECT id, name, email FROM $clean_customers) c (customer_id, customer_name, customer_email)
    USING (customer_id)
