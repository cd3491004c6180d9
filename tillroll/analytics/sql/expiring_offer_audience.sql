-- uses: eligible_unlocks
SELECT customerId, offerKind, offerId, count(*) AS openUnlocks, endDate,
       (endDate - DATE '2022-09-01')::INT AS daysLeft, email
FROM eligible_unlocks JOIN customer_users ON id = customerId
WHERE redeemedAt IS NULL AND endDate BETWEEN DATE '2022-09-02' AND DATE '2022-09-15' AND is_active = 1
GROUP BY ALL
