SELECT c.table_name, c.id, link AS constraint_name, 'FOREIGN_KEY_VIOLATION' AS code, parent_id,
    CASE WHEN d.id IS NOT NULL THEN 'dropped' ELSE 'unknown' END AS cause
FROM $parent_links c
LEFT JOIN $dedupe_audit d ON d.table_name = c.parent_table AND d.id = c.parent_id
WHERE parent_id IS NOT NULL AND (d.id IS NOT NULL OR NOT EXISTS (
    FROM $business_keys p WHERE p.table_name = c.parent_table AND p.id = c.parent_id))
