-- uses: kept_scans
SELECT fromCategory, toCategory, count(*) AS moves, count(DISTINCT customerId) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY fromCategory) AS probability
FROM (
    SELECT customerId, retailerCategory AS toCategory,
           lag(retailerCategory) OVER (PARTITION BY customerId, createdAt::DATE ORDER BY createdAt, id) AS fromCategory
    FROM kept_scans WHERE accepted AND retailerCategory IS NOT NULL
)
WHERE fromCategory IS NOT NULL
GROUP BY fromCategory, toCategory
