-- uses: kept_scans
WITH marked AS (
    SELECT *, createdAt > lag(createdAt) OVER (PARTITION BY customerId ORDER BY createdAt) + INTERVAL 2 HOUR AS opens
    FROM kept_scans
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customerId ORDER BY createdAt) AS trip FROM marked
)
SELECT customerId, min(createdAt) AS tripStart, max(createdAt) AS tripEnd, count(*) AS scans,
       coalesce(sum(amount) FILTER (accepted), 0) AS acceptedAmount
FROM numbered GROUP BY customerId, trip
