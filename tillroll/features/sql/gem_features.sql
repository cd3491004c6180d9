SELECT customer_id AS customerId, sum(entry_value)::BIGINT AS gemsUsed
FROM ledger_entries WHERE ledger = 'gems' AND entry_type = 2 AND debit_type <> 1 AND customer_id IS NOT NULL
GROUP BY customer_id
