SELECT id AS loan_id, (principal_amount * 100)::BIGINT AS principal,
    (outstanding_amount * 100)::BIGINT AS outstanding, (interest_rate * 100)::BIGINT AS rate,
    (emi_amount * 100)::BIGINT AS emi, loan_duration_days // 30 AS months, start_date, end_date
FROM $clean_loans WHERE status = 'active' AND interest_rate BETWEEN 1 AND 30 AND emi_amount > 0
