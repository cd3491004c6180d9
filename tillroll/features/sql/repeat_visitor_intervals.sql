-- uses: kept_scans
WITH visitors AS (
    SELECT customerId, count(DISTINCT createdAt::DATE) AS userVisitCount FROM kept_scans GROUP BY ALL
), gaps AS (
    SELECT customerId, day, day - lag(day) OVER (PARTITION BY customerId ORDER BY day) AS gap
    FROM (SELECT DISTINCT customerId, createdAt::DATE AS day FROM kept_scans WHERE accepted)
)
SELECT customerId, userVisitCount, count(day) AS acceptedDays, round_even(avg(gap), 0) AS meanInterval
FROM visitors LEFT JOIN gaps USING (customerId)
WHERE userVisitCount > 2
GROUP BY customerId, userVisitCount
