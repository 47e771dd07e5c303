WITH RECURSIVE owing AS (FROM $repaying_loans WHERE outstanding > 0),
steps AS (
    SELECT loan_id, rate, emi, 0 AS n, 0::BIGINT AS charged, outstanding AS balance
    FROM owing WHERE (outstanding * rate + 60000) // 120000 < emi
    UNION ALL
    SELECT loan_id, rate, emi, n + 1, (balance * rate + 60000) // 120000 AS i,
        greatest(0, balance + i - emi)
    FROM steps WHERE balance > 0
)
SELECT loan_id, max(n) IS NOT NULL AS pays_off, max(n) AS payments_left,
    (sum(charged)::DECIMAL(30, 0) * 0.01)::DECIMAL(25, 2) AS interest_left,
    DATE '2026-05-11' + 30 * max(n) AS payoff_date,
    coalesce(payoff_date > end_date, true) AS beyond_term
FROM owing LEFT JOIN steps USING (loan_id) GROUP BY loan_id, end_date
