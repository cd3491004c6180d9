-- uses: eligible_unlocks
WITH offers AS (
    SELECT 'coupon' AS offerKind, id AS offerId FROM coupons WHERE categorization = 1
    UNION ALL SELECT 'reward', id FROM rewards WHERE categorization = 1
)
SELECT offerKind, offerId, count(unlockId) AS unlocks, count(DISTINCT customerId) AS customers,
       count(redeemedAt) AS usedUnlocks,
       count(*) FILTER (redeemedAt IS NULL AND endDate <= DATE '2022-09-01') AS expiredUnlocks,
       usedUnlocks / nullif(unlocks, 0) AS useRate,
       median((epoch_us(redeemedAt) - epoch_us(unlockedAt)) / 3.6e9) FILTER (redeemedAt >= unlockedAt)
           AS medianHoursToUse
FROM offers LEFT JOIN eligible_unlocks USING (offerKind, offerId)
GROUP BY offerKind, offerId
