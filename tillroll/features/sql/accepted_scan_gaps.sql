-- uses: kept_scans
SELECT id, customerId, createdAt,
       coalesce(createdAt::DATE - lag(createdAt::DATE) OVER (PARTITION BY customerId ORDER BY createdAt, id), 0)::INT
           AS gapDays
FROM kept_scans WHERE accepted
