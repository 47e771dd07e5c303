SELECT * EXCLUDE (n, r, g),
    CASE WHEN n IS NULL OR n <= 0 THEN 0
        WHEN r <> 0
        THEN try_cast((principal_amount::DOUBLE * r * g / (g - 1))::VARCHAR AS DECIMAL(15, 2))
    END::DECIMAL(15, 2) AS emi_amount
FROM (
    SELECT *, (end_date - start_date)::INT AS loan_duration_days,
        trunc(loan_duration_days / 30) AS n,
        interest_rate::DOUBLE / 12 / 100 AS r,
        pow(1 + r, n) AS g
    FROM $parse_date)
