SELECT * FROM $loaded_rule_results WHERE suite = 'transactions_suite'
