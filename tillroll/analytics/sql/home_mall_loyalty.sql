-- uses: kept_scans
WITH malls AS (
    SELECT customerId, mallId, count(DISTINCT createdAt::DATE) AS visits
    FROM kept_scans WHERE accepted AND mallId IS NOT NULL GROUP BY ALL
)
SELECT customerId, sum(visits)::BIGINT AS mallVisits, first(mallId ORDER BY visits DESC, mallId) AS topMallId,
       max(visits) / sum(visits) AS topShare, preferred_mall_id AS preferredMallId,
       CASE WHEN preferred_mall_id IS NOT NULL
            THEN coalesce(sum(visits) FILTER (mallId = preferred_mall_id), 0) / sum(visits) END AS preferredShare
FROM malls JOIN customer_users ON id = customerId
GROUP BY customerId, preferred_mall_id
