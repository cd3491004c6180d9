WITH entries AS (
    SELECT ledger, customer_id AS customerId, date_trunc('month', created_at)::DATE AS month, entry_type, entry_value
    FROM ledger_entries WHERE customer_id IS NOT NULL AND entry_value > 0 AND created_at::DATE <= DATE '2022-08-17'
), credits AS (
    SELECT ledger, customerId, month AS earnedMonth, sum(entry_value)::BIGINT AS credited
    FROM entries WHERE entry_type = 1 GROUP BY ALL
), debits AS (
    SELECT ledger, customerId, sum(entry_value) AS spent FROM entries WHERE entry_type = 2 GROUP BY ALL
)
SELECT credits.*,
       least(credited, sum(credited) OVER (PARTITION BY ledger, customerId ORDER BY earnedMonth) - coalesce(spent, 0))
           ::BIGINT AS unspent
FROM credits LEFT JOIN debits USING (ledger, customerId)
QUALIFY unspent > 0
