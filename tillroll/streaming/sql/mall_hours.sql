-- uses: kept_scans
SELECT mallId, date_trunc('hour', createdAt) AS hourStart, count(*) AS scans, count(DISTINCT customerId) AS customers,
       count(*) FILTER (response IN (2, 4)) AS rejected, coalesce(sum(amount) FILTER (accepted), 0) AS acceptedAmount
FROM kept_scans WHERE mallId IS NOT NULL
GROUP BY mallId, hourStart
