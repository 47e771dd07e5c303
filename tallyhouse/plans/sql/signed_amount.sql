SELECT id, transaction_type, amount,
    if(transaction_type = 'credit', amount, -amount) AS signed_amount
FROM $clean_transactions
