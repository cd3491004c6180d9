-- uses: kept_scans
SELECT *, amount / sum(amount) OVER (PARTITION BY customerId) AS walletShare,
       walletShare / (sum(amount) OVER (PARTITION BY retailerCategory) / sum(amount) OVER ()) AS affinityIndex
FROM (
    SELECT customerId, retailerCategory, sum(amount) AS amount
    FROM kept_scans WHERE accepted AND amount > 0 AND retailerCategory IS NOT NULL
    GROUP BY ALL
)
