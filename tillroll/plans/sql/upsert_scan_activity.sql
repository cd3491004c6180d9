-- uses: scan_features, kept_scans
WITH old AS (
    SELECT k.customerId, count(*) AS scans
    FROM kept_scans k JOIN customer_scans s USING (id)
    WHERE k.createdAt < DATE '2022-08-01' AND s.received_at < DATE '2022-08-01'
    GROUP BY ALL
)
SELECT f.*, CASE WHEN old.scans IS NULL THEN 'inserted' WHEN old.scans < f.scanCount THEN 'updated'
                 ELSE 'unchanged' END AS changeType
FROM scan_features f LEFT JOIN old USING (customerId)
