SELECT id, upper(replace(name, 'ß', 'SS')) AS name, email, phone, address,
    CASE WHEN date_of_birth SIMILAR TO '\d\d/\d\d/\d{4}' AND date_of_birth NOT LIKE '%/0000'
        THEN try_strptime(date_of_birth, '%d/%m/%Y')::DATE END AS date_of_birth,
    CASE status_code WHEN 1 THEN 'active' WHEN 2 THEN 'inactive' WHEN 3 THEN 'blocked'
        ELSE status_code::VARCHAR END AS status,
    created_date, kyc_verified
FROM $trim_strings
