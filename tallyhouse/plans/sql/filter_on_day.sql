SELECT * FROM $clean_transactions WHERE transaction_date::DATE = DATE '2026-05-11'
