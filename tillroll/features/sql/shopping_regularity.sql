-- uses: kept_scans
SELECT customerId, count(DISTINCT date_trunc('month', createdAt)) AS monthsScanned,
       round((max(createdAt)::DATE - min(createdAt)::DATE) / 30.436875)::BIGINT AS monthSpan,
       100 * monthsScanned / nullif(monthSpan, 0) AS regularity
FROM kept_scans GROUP BY customerId
