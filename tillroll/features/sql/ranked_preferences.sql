-- uses: kept_scans
WITH labels AS (
    SELECT customerId, unnest(['category', 'retailer', 'mall', 'weekday']) AS prefLevel,
           unnest([retailerCategory, retailerName, mallId::VARCHAR, dayname(createdAt)]) AS label
    FROM kept_scans WHERE accepted
)
SELECT customerId, prefLevel,
       (row_number() OVER (PARTITION BY customerId, prefLevel ORDER BY count(*) DESC, label))::INT AS prefRank,
       label, count(*) AS scans
FROM labels WHERE label IS NOT NULL
GROUP BY customerId, prefLevel, label
QUALIFY prefRank <= 3
