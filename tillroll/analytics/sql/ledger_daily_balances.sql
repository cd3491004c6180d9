SELECT *, (sum(credited - debited) OVER (PARTITION BY ledger, customerId ORDER BY entryDate))::BIGINT AS balance,
       balance < 0 AS overdrawn
FROM (
    SELECT ledger, customer_id AS customerId, created_at::DATE AS entryDate,
           coalesce(sum(entry_value) FILTER (entry_type = 1), 0)::BIGINT AS credited,
           coalesce(sum(entry_value) FILTER (entry_type = 2), 0)::BIGINT AS debited
    FROM ledger_entries
    WHERE customer_id IS NOT NULL AND entry_value IS NOT NULL AND entry_type IN (1, 2)
      AND created_at::DATE <= DATE '2022-08-17'
    GROUP BY ALL
)
