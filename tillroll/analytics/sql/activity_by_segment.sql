-- uses: activity_features
SELECT grouping(tierId, source, gender)::INT AS groupingId, tierId, source, gender,
       count(*) AS customers, count(scanCount) AS scanners, count(*) FILTER (isRisky = 1) AS riskyCustomers,
       count(couponUsedCount) AS couponUsers, sum(totalScanAmount) AS totalScanAmount,
       avg(userVisitCount) AS meanVisits
FROM activity_features
GROUP BY CUBE (tierId, source, gender) HAVING count(*) > 0
