SELECT * FROM $loaded_rule_results WHERE suite = 'accounts_suite'
