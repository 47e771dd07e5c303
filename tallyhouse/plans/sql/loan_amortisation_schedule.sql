WITH RECURSIVE steps AS (
    SELECT loan_id, rate, emi, months, start_date, 0 AS n, 0::BIGINT AS charged,
        0::BIGINT AS paid, principal AS balance
    FROM $repaying_loans WHERE principal > 0
    UNION ALL
    SELECT loan_id, rate, emi, months, start_date, n + 1, (balance * rate + 60000) // 120000 AS i,
        if(n + 1 = months, balance + i, greatest(i, least(emi, balance + i))) AS p, balance + i - p
    FROM steps WHERE n < months
)
SELECT loan_id, n AS instalment_number, start_date + 30 * n AS due_date,
    (paid * 0.01)::DECIMAL(16, 2) AS payment, (charged * 0.01)::DECIMAL(15, 2) AS interest,
    ((paid - charged) * 0.01)::DECIMAL(15, 2) AS principal_paid,
    (balance * 0.01)::DECIMAL(15, 2) AS closing_balance
FROM steps WHERE n > 0
