-- uses: kept_scans, eligible_unlocks
WITH scanned AS (
    SELECT u.id AS customerId, u.created_at AS signupAt, min(k.createdAt) AS scanAt
    FROM customer_users u LEFT JOIN kept_scans k ON k.customerId = u.id AND k.accepted AND k.createdAt >= u.created_at
    WHERE u.created_at::DATE <= DATE '2022-08-17'
    GROUP BY u.id, u.created_at
)
SELECT s.customerId, signupAt, scanAt, min(unlockedAt) AS unlockAt,
       min(redeemedAt) FILTER (redeemedAt >= unlockedAt AND redeemedAt::DATE <= DATE '2022-08-17') AS redeemAt,
       (scanAt IS NOT NULL)::INT + (unlockAt IS NOT NULL)::INT + (redeemAt IS NOT NULL)::INT AS stepsDone
FROM scanned s
LEFT JOIN eligible_unlocks e ON e.customerId = s.customerId AND offerKind = 'coupon' AND unlockedAt >= scanAt
GROUP BY s.customerId, signupAt, scanAt
