SELECT *, TIMESTAMP '2026-05-11 23:59:59' AS loaded_at FROM $clean_accounts
