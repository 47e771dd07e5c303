SELECT * FROM $clean_transactions WHERE amount BETWEEN 50 AND 5000
