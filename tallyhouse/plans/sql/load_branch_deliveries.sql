WITH typed_columns (entity, column_name, kind) AS (
    VALUES ('customers', 'status_code', 'code'), ('customers', 'created_date', 'time'),
        ('customers', 'kyc_verified', 'flag'),
        ('accounts', 'customer_id', 'id'), ('accounts', 'balance', 'money'),
        ('accounts', 'opened_date', 'date'),
        ('transactions', 'account_id', 'id'), ('transactions', 'amount', 'money'),
        ('transactions', 'transaction_date', 'time'),
        ('loans', 'customer_id', 'id'), ('loans', 'principal_amount', 'money'),
        ('loans', 'outstanding_amount', 'money'), ('loans', 'interest_rate', 'rate')
), fields AS (
    SELECT record_id, entity, column_name, trim(field_text, ' ') AS v, CASE kind
        WHEN 'id' THEN v SIMILAR TO '-?\d{1,18}'
        WHEN 'code' THEN v SIMILAR TO '-?\d{1,18}' AND try_cast(v AS INTEGER) IS NOT NULL
        WHEN 'flag' THEN lower(v) IN ('true', 'false')
        WHEN 'money' THEN v SIMILAR TO '-?\d+(\.\d+)?'
            AND coalesce(abs(try_cast(v AS DECIMAL(38, 2))) < 10000000000000, false)
        WHEN 'rate' THEN v SIMILAR TO '-?\d+(\.\d+)?'
            AND coalesce(abs(try_cast(v AS DECIMAL(38, 2))) < 1000, false)
        WHEN 'date' THEN v SIMILAR TO '\d{4}-\d\d-\d\d' AND v >= '0001'
            AND try_strptime(v, '%Y-%m-%d') IS NOT NULL
        WHEN 'time' THEN v SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' AND v >= '0001'
            AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL
        END AS fits
    FROM $record_fields LEFT JOIN typed_columns USING (entity, column_name)
    WHERE entity IN ('customers', 'accounts', 'transactions', 'loans')
), gathered AS (
    SELECT record_id, entity, map(list(column_name), list(v)) AS f,
        coalesce(list(column_name) FILTER (v IS NOT NULL AND NOT fits), []) AS failed
    FROM fields GROUP BY record_id, entity
), parsed AS (
    SELECT record_id, entity,
        CASE WHEN f['id'] SIMILAR TO '-?\d{1,18}' THEN try_cast(f['id'] AS BIGINT) END AS id,
        list_sort(if(id IS NULL, failed || ['id'], failed)) AS failures,
        try_cast(CASE entity WHEN 'accounts' THEN f['balance'] WHEN 'transactions' THEN f['amount']
            WHEN 'loans' THEN f['principal_amount'] END AS DECIMAL(15, 2)) AS money,
        CASE entity WHEN 'customers' THEN f['email'] WHEN 'accounts' THEN f['account_number']
            WHEN 'transactions' THEN f['reference_id'] ELSE id::VARCHAR END AS business_key,
        CASE WHEN len(failures) > 0 THEN 'unconvertible'
            WHEN entity = 'transactions' AND coalesce(money, 0) <= 0 THEN 'bad_amount' END AS early
    FROM gathered
), decided AS (
    SELECT *, coalesce(early, if(row_number() OVER (
        PARTITION BY entity, early, business_key ORDER BY id, record_id) = 1, 'loaded', 'duplicate'))
        AS outcome
    FROM parsed
)
SELECT record_id, entity, coalesce(outcome, 'malformed') AS fate,
    nullif(array_to_string(failures, ','), '') AS failed_columns,
    if(outcome = 'loaded', id, NULL) AS id, if(outcome = 'loaded', money, NULL) AS money
FROM csv_records LEFT JOIN decided USING (record_id, entity)
