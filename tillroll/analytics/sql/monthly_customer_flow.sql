-- uses: kept_scans
WITH shoppers AS (
    SELECT mallId, customerId, list(DISTINCT date_trunc('month', createdAt)::TIMESTAMP) AS months
    FROM kept_scans WHERE mallId IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT mallId, unnest(generate_series(min(list_min(months)), TIMESTAMP '2022-08-01', INTERVAL 1 MONTH)) AS month
    FROM shoppers GROUP BY mallId
), states AS (
    SELECT mallId, month, list_contains(months, month) AS active,
           list_contains(months, month - INTERVAL 1 MONTH) AS activeBefore, list_min(months) = month AS firstTime
    FROM calendar JOIN shoppers USING (mallId)
)
SELECT mallId, month::DATE AS scanMonth, count(*) FILTER (active) AS activeCustomers,
       count(*) FILTER (firstTime) AS newCustomers,
       count(*) FILTER (active AND activeBefore) AS retainedCustomers,
       count(*) FILTER (active AND NOT activeBefore AND NOT firstTime) AS returnedCustomers,
       count(*) FILTER (activeBefore AND NOT active) AS lapsedCustomers
FROM states GROUP BY mallId, month
