SELECT * REPLACE (
    trim(name, ' ') AS name, trim(email, ' ') AS email, trim(phone, ' ') AS phone,
    trim(address, ' ') AS address, trim(date_of_birth, ' ') AS date_of_birth)
FROM raw_customers
