-- uses: eligible_unlocks
WITH days AS (
    SELECT *, unnest(generate_series(unlockedAt::DATE, DATE '2022-08-17', INTERVAL 1 DAY))::DATE AS reportDate
    FROM eligible_unlocks
)
SELECT offerKind, reportDate, count(*) FILTER (usable) AS openUnlocks,
       count(DISTINCT customerId) FILTER (usable) AS holders
FROM (
    SELECT *, coalesce(redeemedAt::DATE > reportDate, true) AND coalesce(endDate > reportDate, true) AS usable FROM days
)
GROUP BY offerKind, reportDate
