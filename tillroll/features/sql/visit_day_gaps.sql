-- uses: kept_scans
SELECT *, (visitDate - lag(visitDate) OVER (PARTITION BY customerId ORDER BY visitDate))::INT AS gapDays
FROM (SELECT customerId, createdAt::DATE AS visitDate, count(*) AS scans FROM kept_scans GROUP BY ALL)
