SELECT * FROM $loaded_rule_results WHERE suite = 'loans_suite'
