WITH RECURSIVE contacts AS (
    SELECT id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM raw_customers
    WHERE contact <> ''
    UNION
    SELECT id, 'phone', ltrim(regexp_replace(phone, '[^0-9]', '', 'g'), '0') AS digits
    FROM raw_customers WHERE length(digits) >= 7
), links AS (
    SELECT a.id AS one, b.id AS other FROM contacts a JOIN contacts b USING (kind, contact)
), reached (id, member) AS (
    SELECT id, id FROM raw_customers
    UNION SELECT id, other FROM reached JOIN links ON one = member
)
SELECT id, min(member) AS group_id, count(DISTINCT member) AS group_size FROM reached GROUP BY id
