SELECT * FROM $owned_rows WHERE customer_id IN (SELECT customer_id FROM customer_deletions)
