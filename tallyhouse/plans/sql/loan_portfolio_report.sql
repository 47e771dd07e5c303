SELECT CASE grouping(loan_type, start_year)
        WHEN 0 THEN 'type_year' WHEN 1 THEN 'type' ELSE 'all' END AS grain,
    loan_type, start_year, count(*) AS loan_count,
    count(*) FILTER (status = 'defaulted') AS defaulted_count,
    coalesce(sum(principal_amount), 0)::DECIMAL(25, 2) AS principal_sum,
    coalesce(sum(outstanding_amount), 0)::DECIMAL(25, 2) AS outstanding_sum,
    coalesce(sum(emi_amount) FILTER (status = 'active'), 0)::DECIMAL(25, 2) AS active_emi_sum,
    sum(weight * interest_rate) / sum(weight) AS average_rate
FROM (
    SELECT *, year(start_date)::INT AS start_year,
        CASE WHEN outstanding_amount > 0 AND interest_rate IS NOT NULL
            THEN outstanding_amount::DOUBLE END AS weight
    FROM $clean_loans)
GROUP BY ROLLUP (loan_type, start_year)
