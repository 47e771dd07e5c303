-- DuckDB divides decimals in floating point, so the percentage is rounded in whole numbers.
SELECT id, principal_amount, outstanding_amount,
    ((sign(repaid) * sign(lent) * ((20000 * abs(repaid) + abs(lent)) // (2 * abs(lent))))
        ::DECIMAL(30, 0) * 0.01)::DECIMAL(20, 2) AS repayment_percentage
FROM (
    SELECT *, nullif((principal_amount * 100)::HUGEINT, 0) AS lent,
        lent - (outstanding_amount * 100)::HUGEINT AS repaid
    FROM raw_loans)
