SELECT product, p.id, customer_id, if(kyc_verified, 'Verified', 'Pending') AS kyc_label,
    array_to_string([upper(word[1]) || word[2:] FOR word IN string_split(kind, ' ')], ' ')
        AS type_label,
    prefix || if(amount < 0, '-', '') || format('{:,}', floor(abs(amount))::BIGINT)
        || rtrim(rtrim(right(amount::VARCHAR, 3), '0'), '.') AS amount_label,
    rate::VARCHAR || '%' AS rate_label
FROM (
    SELECT 'account' AS product, id, customer_id, regexp_replace(account_type, '_', ' ') AS kind,
        currency || ' ' AS prefix, balance AS amount, NULL AS rate
    FROM $clean_accounts
    UNION ALL
    SELECT 'loan', id, customer_id, loan_type, '$', principal_amount, interest_rate
    FROM $clean_loans
) p JOIN $clean_customers c ON c.id = p.customer_id
