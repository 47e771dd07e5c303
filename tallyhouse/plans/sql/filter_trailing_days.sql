SELECT * FROM $clean_transactions WHERE transaction_date >= TIMESTAMP '2026-04-11'
