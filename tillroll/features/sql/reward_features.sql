-- uses: eligible_unlocks
SELECT customerId, count(*) AS rewardUnlockCount, nullif(count(redeemedAt), 0) AS rewardUsedCount,
       nullif(count(*) FILTER (redeemedAt IS NULL AND endDate <= DATE '2022-09-01'), 0) AS rewardExpired
FROM eligible_unlocks WHERE offerKind = 'reward'
GROUP BY customerId
