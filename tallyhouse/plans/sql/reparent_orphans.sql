SELECT c.table_name, c.id, c.parent_id AS old_parent_id, d.kept_id AS new_parent_id
FROM $parent_links c JOIN $dedupe_audit d ON d.table_name = c.parent_table AND d.id = c.parent_id
WHERE d.key_value <> ''
