SELECT * FROM $loaded_rule_results WHERE suite = 'customers_suite'
