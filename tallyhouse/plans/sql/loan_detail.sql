SELECT * FROM $clean_loans
JOIN (SELECT id, name, email FROM $clean_customers) c (customer_id, customer_name, customer_email)
    USING (customer_id)
JOIN (SELECT id, repayment_percentage FROM $repayment_percentage) USING (id)
