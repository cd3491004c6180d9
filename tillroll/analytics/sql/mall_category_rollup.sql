-- uses: kept_scans
SELECT (3 - grouping(mallId) - grouping(scanMonth) - grouping(retailerCategory))::INT AS groupLevel,
       mallId, scanMonth, retailerCategory, count(*) AS scans, count(DISTINCT customerId) AS customers,
       coalesce(sum(amount), 0) AS totalAmount, coalesce(avg(amount), 0) AS meanAmount
FROM (SELECT *, date_trunc('month', createdAt)::DATE AS scanMonth FROM kept_scans WHERE accepted)
GROUP BY ROLLUP (mallId, scanMonth, retailerCategory) HAVING count(*) > 0
