SELECT suite, rule, column_name, category, count(id) AS element_count,
    count(*) FILTER (missing) AS missing_count,
    CASE WHEN rule = 'row_count' THEN (count(id) NOT BETWEEN fewest AND most)::BIGINT
        ELSE count(*) FILTER (broken) END AS unexpected_count,
    unexpected_count = 0 AS success
FROM $declared_rules LEFT JOIN $rule_outcomes USING (suite, rule, column_name)
GROUP BY suite, rule, column_name, category, fewest, most
