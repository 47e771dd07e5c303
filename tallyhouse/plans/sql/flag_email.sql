SELECT DISTINCT id, email,
    regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\r?\n?') AS email_valid,
    regexp_full_match(email, '[^@]+@[^@]+\.[^@]+')
        AND NOT regexp_matches(email, '[\s\v\pZ\x{FEFF}]') AS email_valid_loose
FROM $trim_strings
