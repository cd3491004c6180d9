-- uses: eligible_unlocks
SELECT *, CASE WHEN redeemedAt IS NOT NULL THEN 'used' WHEN endDate <= DATE '2022-09-01' THEN 'expired'
               ELSE 'open' END AS status
FROM eligible_unlocks
