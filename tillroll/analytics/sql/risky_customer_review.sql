-- uses: scan_features, kept_scans, coupon_features, reward_features
SELECT f.customerId, scanCount, userVisitCount, refuteRejectPercent,
       (SELECT coalesce(sum(amount), 0) FROM kept_scans k WHERE k.customerId = f.customerId AND response = 4)
           AS lostAmount,
       coalesce(couponUsedCount, 0) + coalesce(rewardUsedCount, 0) AS offersUsed, u.email, u.tier_id AS tierId
FROM scan_features f
LEFT JOIN coupon_features USING (customerId)
LEFT JOIN reward_features USING (customerId)
LEFT JOIN customer_users u ON u.id = f.customerId
WHERE isRisky = 1
