SELECT * FROM $loaded_rule_results WHERE rule = 'in_set'
