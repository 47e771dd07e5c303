SELECT * FROM $clean_transactions
WHERE transaction_date BETWEEN TIMESTAMP '2025-06-01' AND TIMESTAMP '2026-03-31'
