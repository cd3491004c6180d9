-- uses: kept_scans
WITH shoppers AS (
    SELECT customerId AS referred_id, coalesce(sum(amount), 0) AS spend FROM kept_scans WHERE accepted GROUP BY ALL
), classed AS (
    SELECT customer_id, entry_value, spend,
           CASE WHEN referred_id IS NULL THEN 'unnamed'
                WHEN referred_id = customer_id THEN 'self'
                WHEN row_number() OVER claims > 1
                    THEN if(first(customer_id) OVER claims = customer_id, 'repeat', 'rival')
                WHEN spend IS NULL THEN 'idle' ELSE 'sound' END AS class
    FROM ledger_entries LEFT JOIN shoppers USING (referred_id)
    WHERE ledger = 'points' AND credit_type = 12 AND customer_id IS NOT NULL AND id IS NOT NULL
      AND created_at::DATE <= DATE '2022-08-17'
    WINDOW claims AS (
        PARTITION BY referred_id, referred_id = customer_id ORDER BY created_at, customer_id, id, entry_value NULLS LAST
    )
)
SELECT customer_id AS customerId, count(*) AS credits,
       count(*) FILTER (class = 'unnamed') AS unnamedCredits, count(*) FILTER (class = 'self') AS selfCredits,
       count(*) FILTER (class = 'repeat') AS repeatCredits, count(*) FILTER (class = 'rival') AS rivalCredits,
       count(*) FILTER (class = 'idle') AS idleCredits, count(*) FILTER (class = 'sound') AS soundCredits,
       coalesce(sum(entry_value) FILTER (class IN ('self', 'repeat', 'rival')), 0)::BIGINT AS excessPoints,
       coalesce(sum(spend) FILTER (class = 'sound'), 0) AS referredSpend
FROM classed GROUP BY customer_id
