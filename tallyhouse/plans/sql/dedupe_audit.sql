SELECT DISTINCT table_name, id, key_value,
    min(id) OVER (PARTITION BY table_name, key_value) AS kept_id
FROM $business_keys WHERE loadable QUALIFY id <> kept_id
