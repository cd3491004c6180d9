-- uses: kept_scans
SELECT k.id AS scanId, k.customerId, k.createdAt, max(a.created_at) AS clickAt, k.amount
FROM kept_scans k
JOIN app_activity a ON a.user_id = k.customerId AND a.created_at BETWEEN k.createdAt - INTERVAL 24 HOUR AND k.createdAt
WHERE k.accepted AND a.kind = 'notification_click'
GROUP BY ALL
