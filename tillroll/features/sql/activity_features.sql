-- uses: customer_profiles, aligned_families
SELECT * REPLACE (
    CASE WHEN isfinite(totalScanAmount) THEN totalScanAmount END AS totalScanAmount,
    CASE WHEN isfinite(averageScanAmount) THEN averageScanAmount END AS averageScanAmount
)
FROM customer_profiles JOIN aligned_families USING (customerId)
