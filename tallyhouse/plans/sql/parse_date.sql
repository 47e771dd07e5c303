SELECT * REPLACE (
    trim(loan_type, ' ') AS loan_type,
    trim(status, ' ') AS status,
    CASE WHEN start_date SIMILAR TO ' *\d\d/\d\d/\d{4} *' AND start_date NOT LIKE '%/0000%'
        THEN try_strptime(trim(start_date), '%d/%m/%Y')::DATE END AS start_date,
    CASE WHEN end_date SIMILAR TO ' *\d\d/\d\d/\d{4} *' AND end_date NOT LIKE '%/0000%'
        THEN try_strptime(trim(end_date), '%d/%m/%Y')::DATE END AS end_date)
FROM raw_loans
