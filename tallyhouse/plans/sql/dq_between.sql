SELECT * FROM $loaded_rule_results WHERE rule = 'between'
