-- uses: scan_features
WITH latest AS (
    SELECT * FROM customer_fcm WHERE created_at::DATE <= DATE '2022-08-17' AND customer_id IS NOT NULL
    QUALIFY created_at = max(created_at) OVER (PARTITION BY customer_id)
)
SELECT customerId, userVisitCount, shoppingInterval, lastScan, (DATE '2022-08-17' - lastScan::DATE)::INT AS daysAway,
       totalScanAmount,
       CASE WHEN customerId NOT IN (SELECT customer_id FROM latest) THEN 'no_token'
            WHEN customerId IN (SELECT customer_id FROM latest WHERE reason = 'Token Invalidated By Script')
                THEN 'uninstalled'
            ELSE 'reachable' END AS pushState
FROM scan_features JOIN customer_users ON id = customerId
WHERE is_active = 1 AND userVisitCount > 2 AND daysAway > 2 * shoppingInterval
