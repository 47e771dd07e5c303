WITH parsed AS (
    SELECT * EXCLUDE (page, page_limit),
        coalesce(nullif(try_cast(regexp_extract(page, '^ *[+-]?\d{1,9}') AS INT), 0), 1) AS page,
        coalesce(nullif(try_cast(regexp_extract(page_limit, '^ *[+-]?\d{1,9}') AS INT), 0), 25)
            AS page_limit,
        [CASE WHEN d SIMILAR TO '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?' AND d >= '0001'
            THEN try_strptime(d, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END
            FOR d IN [from_date, to_date]] AS times,
        [CASE WHEN a SIMILAR TO '\d{1,13}(\.\d\d?)?' THEN try_cast(a AS DECIMAL(15, 2)) END
            FOR a IN [min_amount, max_amount]] AS amounts
    FROM portal_requests
    WHERE endpoint IN ('list_customers', 'list_accounts', 'list_transactions', 'list_loans')
), checked AS (
    SELECT *, CASE WHEN page < 1 THEN 'page'
        WHEN page_limit NOT BETWEEN 1 AND 100 THEN 'page_limit'
        WHEN endpoint <> 'list_transactions' THEN NULL
        WHEN from_date <> '' AND times[1] IS NULL THEN 'from_date'
        WHEN to_date <> '' AND times[2] IS NULL THEN 'to_date'
        WHEN times[1] > times[2] THEN 'date_order'
        WHEN min_amount <> '' AND amounts[1] IS NULL THEN 'min_amount'
        WHEN max_amount <> '' AND amounts[2] IS NULL THEN 'max_amount'
        WHEN amounts[1] > amounts[2] THEN 'amount_order' END AS error
    FROM parsed
)
SELECT request_id, page, page_limit,
    CASE WHEN error IS NULL THEN (page::BIGINT - 1) * page_limit END AS row_offset, error
FROM checked
