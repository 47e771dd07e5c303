SELECT record_id, entity, column_name,
    CASE WHEN list_contains(names, column_name) THEN fields[list_position(names, column_name)]
        ELSE default_text END AS column_value,
    NOT list_contains(names, column_name) AS defaulted
FROM $well_formed_records
JOIN (VALUES
    ('customers', 'created_date', '2026-05-11 23:59:59'), ('customers', 'kyc_verified', 'False'),
    ('accounts', 'currency', 'USD'), ('transactions', 'currency', 'USD')
) declared (entity, column_name, default_text) USING (entity)
