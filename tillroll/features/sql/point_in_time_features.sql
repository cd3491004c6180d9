-- uses: scan_features, device_features, eligible_unlocks, game_features
WITH unlocks AS (
    SELECT *, coalesce(redeemedAt::DATE <= DATE '2022-08-17', false) AS used,
           NOT used AND endDate <= DATE '2022-08-17' AS expired
    FROM eligible_unlocks
), offers AS (
    SELECT customerId,
           nullif(count(*) FILTER (offerKind = 'coupon'), 0) AS couponUnlockCount,
           nullif(count(*) FILTER (offerKind = 'coupon' AND used), 0) AS couponUsedCount,
           nullif(count(*) FILTER (offerKind = 'coupon' AND expired), 0) AS couponExpired,
           nullif(count(*) FILTER (offerKind = 'reward'), 0) AS rewardUnlockCount,
           nullif(count(*) FILTER (offerKind = 'reward' AND used), 0) AS rewardUsedCount,
           nullif(count(*) FILTER (offerKind = 'reward' AND expired), 0) AS rewardExpired
    FROM unlocks GROUP BY customerId
), actions AS (
    SELECT customer_id AS customerId, created_at, game AS kind, id, is_awarded AS amount
    FROM game_plays WHERE game = 'scan_win'
    UNION ALL
    SELECT user_id, created_at, kind, id, NULL
    FROM app_activity WHERE kind IN ('notification_click', 'transfer', 'news_feed')
    UNION ALL
    SELECT customer_id, created_at, ledger, id, entry_value
    FROM ledger_entries
    WHERE ledger = 'gems' AND entry_type = 2 AND debit_type <> 1 OR ledger = 'points' AND credit_type = 12
), counters AS (
    SELECT customerId,
           (sum(1) FILTER (kind = 'scan_win'))::BIGINT AS scanwinParticipation,
           (sum(amount) FILTER (kind = 'scan_win'))::BIGINT AS scanwinCompletion,
           (sum(1) FILTER (kind = 'notification_click'))::BIGINT AS notificationClicked,
           (sum((id IS NOT NULL)::INT) FILTER (kind = 'transfer'))::BIGINT AS delightTransfer,
           (sum((id IS NOT NULL)::INT) FILTER (kind = 'news_feed'))::BIGINT AS newsFeedInteraction,
           (sum(amount) FILTER (kind = 'gems'))::BIGINT AS gemsUsed,
           (sum((id IS NOT NULL)::INT) FILTER (kind = 'points'))::BIGINT AS usersReferred
    FROM actions WHERE customerId IS NOT NULL AND created_at::DATE <= DATE '2022-08-17'
    GROUP BY customerId
), families AS (
    SELECT * FROM scan_features
    FULL JOIN device_features USING (customerId)
    FULL JOIN offers USING (customerId)
    FULL JOIN game_features USING (customerId)
    FULL JOIN counters USING (customerId)
)
SELECT u.id AS customerId, DATE '2022-08-17' - u.created_at::DATE AS customerLifetime,
       f.* EXCLUDE (customerId) REPLACE (
           CASE WHEN isfinite(totalScanAmount) THEN totalScanAmount END AS totalScanAmount,
           CASE WHEN isfinite(averageScanAmount) THEN averageScanAmount END AS averageScanAmount
       )
FROM customer_users u JOIN families f ON f.customerId = u.id
WHERE u.created_at::DATE <= DATE '2022-08-17'
