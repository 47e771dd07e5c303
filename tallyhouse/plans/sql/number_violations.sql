SELECT record_id, entity, column_name, field_text,
    CASE WHEN field_text NOT SIMILAR TO ' *-?\d+(\.\d+)? *' THEN 'NOT_A_NUMBER'
        WHEN coalesce(abs(try_cast(field_text AS DECIMAL(38, 2))) >= too_large, true)
        THEN 'WIDTH_VIOLATION' END AS code
FROM $record_fields
JOIN (VALUES
    ('accounts', 'balance', 10000000000000), ('transactions', 'amount', 10000000000000),
    ('loans', 'principal_amount', 10000000000000), ('loans', 'outstanding_amount', 10000000000000),
    ('loans', 'interest_rate', 1000)
) checked (entity, column_name, too_large) USING (entity, column_name)
WHERE field_text IS NOT NULL AND code IS NOT NULL
