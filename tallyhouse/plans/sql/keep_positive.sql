SELECT * FROM raw_transactions WHERE amount > 0
