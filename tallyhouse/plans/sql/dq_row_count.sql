SELECT * FROM $loaded_rule_results WHERE rule = 'row_count'
