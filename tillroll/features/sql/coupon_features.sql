-- uses: eligible_unlocks
SELECT customerId, count(*) AS couponUnlockCount, nullif(count(redeemedAt), 0) AS couponUsedCount,
       nullif(count(*) FILTER (redeemedAt IS NULL AND endDate <= DATE '2022-09-01'), 0) AS couponExpired
FROM eligible_unlocks WHERE offerKind = 'coupon'
GROUP BY customerId
