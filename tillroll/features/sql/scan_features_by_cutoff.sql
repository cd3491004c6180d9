-- The scan features at the default cutoff, one month before it, and at the twelve month ends before it.
-- uses: kept_scans
WITH cutoffs AS (
    SELECT last_day(month) AS cutoff FROM range(DATE '2021-08-01', DATE '2022-08-01', INTERVAL 1 MONTH) t(month)
    UNION ALL VALUES (DATE '2022-07-17'), (DATE '2022-08-17')
), scans AS (
    SELECT * FROM cutoffs JOIN kept_scans ON createdAt::DATE <= cutoff
), totals AS (
    SELECT cutoff, customerId,
           count(*) FILTER (response = 0) AS refute,
           count(*) FILTER (response = 1) AS directSuccess,
           count(*) FILTER (response = 2) AS directReject,
           count(*) FILTER (response = 3) AS refuteSuccess,
           count(*) FILTER (response = 4) AS refuteReject,
           count(*) FILTER (response = 5) AS manualSuccess,
           count(DISTINCT createdAt::DATE) AS userVisitCount,
           count(*) AS scanCount,
           min(createdAt) AS firstScan,
           max(createdAt) AS lastScan,
           count(DISTINCT mallId) FILTER (accepted) AS numberMalls,
           count(DISTINCT retailerCategoryId) FILTER (accepted) AS totalCategories,
           count(DISTINCT retailerId) FILTER (accepted) AS totalRetailers,
           coalesce(sum(amount) FILTER (accepted), 0) AS totalScanAmount,
           coalesce(avg(amount) FILTER (accepted), 0) AS averageScanAmount,
           round_even(refuteSuccess / scanCount * 100, 0) / 100 AS refuteSuccessRate,
           round_even(refuteReject / scanCount * 100, 0) / 100 AS refuteRejectPercent
    FROM scans GROUP BY cutoff, customerId
), intervals AS (
    SELECT cutoff, customerId, coalesce(round_even(median(gap), 0), 0) AS shoppingInterval
    FROM (
        SELECT cutoff, customerId, day - lag(day) OVER (PARTITION BY cutoff, customerId ORDER BY day) AS gap
        FROM (SELECT DISTINCT cutoff, customerId, createdAt::DATE AS day FROM scans)
    ) GROUP BY ALL
), by_category AS (
    SELECT cutoff, customerId, list(label ORDER BY n DESC, label) AS labels
    FROM (SELECT cutoff, customerId, retailerCategory AS label, count(*) AS n FROM scans WHERE accepted GROUP BY ALL)
    WHERE label IS NOT NULL GROUP BY ALL
), by_name AS (
    SELECT cutoff, customerId, list(label ORDER BY n DESC, label) AS labels
    FROM (SELECT cutoff, customerId, retailerName AS label, count(*) AS n FROM scans WHERE accepted GROUP BY ALL)
    WHERE label IS NOT NULL GROUP BY ALL
)
SELECT cutoff, customerId, refute, directSuccess, directReject, refuteSuccess, refuteReject, manualSuccess,
       userVisitCount, scanCount, shoppingInterval, firstScan, lastScan,
       numberMalls, totalCategories, totalRetailers, totalScanAmount, averageScanAmount,
       (refuteRejectPercent >= 0.25 AND userVisitCount <= 3)::INT AS isRisky,
       refuteSuccessRate, refuteRejectPercent,
       c.labels[1] AS preferredCategory1, c.labels[2] AS preferredCategory2, c.labels[3] AS preferredCategory3,
       n.labels[1] AS preferredretailer1, n.labels[2] AS preferredretailer2, n.labels[3] AS preferredretailer3
FROM totals
JOIN intervals USING (cutoff, customerId)
LEFT JOIN by_category c USING (cutoff, customerId)
LEFT JOIN by_name n USING (cutoff, customerId)
