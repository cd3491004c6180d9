SELECT customer_id AS customerId, count(id) AS usersReferred
FROM ledger_entries WHERE ledger = 'points' AND credit_type = 12 AND customer_id IS NOT NULL
GROUP BY customer_id
