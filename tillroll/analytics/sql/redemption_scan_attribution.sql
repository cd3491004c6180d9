-- uses: eligible_unlocks, kept_scans
SELECT offerKind, unlockId, e.customerId, redeemedAt, k.id AS scanId, k.retailerId, k.amount
FROM eligible_unlocks e
LEFT JOIN (SELECT * FROM kept_scans WHERE accepted) k
    ON k.customerId = e.customerId AND k.createdAt BETWEEN redeemedAt AND redeemedAt + INTERVAL 24 HOUR
WHERE redeemedAt::DATE <= DATE '2022-08-17'
QUALIFY row_number() OVER (PARTITION BY offerKind, unlockId ORDER BY k.createdAt, k.id) = 1
