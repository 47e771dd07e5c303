SELECT * FROM $clean_transactions WHERE transaction_type = 'debit' AND status = 'completed'
