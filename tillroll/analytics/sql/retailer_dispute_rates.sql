-- uses: scan_features, kept_scans
SELECT retailerId, retailerName, count(*) AS scans, count(*) FILTER (response IN (2, 4)) AS rejected,
       count(*) FILTER (response IN (0, 3, 4)) AS disputed, disputed / scans AS disputeRate,
       count(*) FILTER (response = 3) / nullif(count(*) FILTER (response IN (3, 4)), 0) AS disputeWinRate,
       count(DISTINCT customerId) FILTER (isRisky = 1) AS riskyCustomers
FROM kept_scans JOIN scan_features USING (customerId)
GROUP BY retailerId, retailerName
