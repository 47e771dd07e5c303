SELECT id, principal_amount, interest_rate, loan_duration_days, emi_amount FROM $clean_loans
