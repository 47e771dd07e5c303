WITH texts AS (
    SELECT record_id, map(list(column_name), list(trim(field_text, ' '))) AS f
    FROM $record_fields WHERE entity = 'transactions' GROUP BY record_id
), typed AS (
    SELECT record_id, f,
        CASE WHEN f['id'] SIMILAR TO '-?\d{1,18}' THEN try_cast(f['id'] AS BIGINT) END AS id,
        CASE WHEN f['account_id'] SIMILAR TO '-?\d{1,18}'
            THEN try_cast(f['account_id'] AS BIGINT) END AS account_id,
        f['transaction_type'] AS transaction_type,
        CASE WHEN f['amount'] SIMILAR TO '-?\d+(\.\d+)?'
            AND abs(try_cast(f['amount'] AS DECIMAL(38, 2))) < 10000000000000
            THEN try_cast(f['amount'] AS DECIMAL(15, 2)) END AS amount,
        f['currency'] AS currency,
        CASE WHEN f['transaction_date'] SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
            AND f['transaction_date'] >= '0001'
            THEN try_strptime(f['transaction_date'], '%Y-%m-%d %H:%M:%S') END AS transaction_date,
        f['description'] AS description, f['status'] AS status, f['reference_id'] AS reference_id
    FROM texts
)
SELECT * EXCLUDE (f), concat_ws(',',
    CASE WHEN id IS NULL AND f['id'] IS NOT NULL THEN 'id' END,
    CASE WHEN account_id IS NULL AND f['account_id'] IS NOT NULL THEN 'account_id' END,
    CASE WHEN amount IS NULL AND f['amount'] IS NOT NULL THEN 'amount' END,
    CASE WHEN transaction_date IS NULL AND f['transaction_date'] IS NOT NULL
        THEN 'transaction_date' END) AS failed_columns
FROM typed
