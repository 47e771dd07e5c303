SELECT record_id, fields IS NULL AS malformed,
    fields[list_position(names, 'id')] AS id,
    fields[list_position(names, 'name')] AS name,
    fields[list_position(names, 'email')] AS email,
    fields[list_position(names, 'phone')] AS phone,
    fields[list_position(names, 'address')] AS address,
    fields[list_position(names, 'date_of_birth')] AS date_of_birth,
    fields[list_position(names, 'status_code')] AS status_code,
    fields[list_position(names, 'created_date')] AS created_date,
    fields[list_position(names, 'kyc_verified')] AS kyc_verified
FROM csv_records r LEFT JOIN $well_formed_records USING (record_id)
WHERE r.entity = 'customers'
