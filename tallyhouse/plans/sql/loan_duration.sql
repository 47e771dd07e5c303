SELECT id, start_date, end_date, loan_duration_days,
    trunc(loan_duration_days / 30)::INT AS instalments
FROM $clean_loans
