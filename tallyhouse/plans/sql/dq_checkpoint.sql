SELECT coalesce(r.suite, 'all') AS suite, count(*) AS rules_evaluated,
    count(*) FILTER (r.success) AS rules_passed,
    sum(r.unexpected_count)::BIGINT AS unexpected_count, bool_and(r.success) AS success
FROM $loaded_rule_results r GROUP BY ROLLUP (r.suite)
