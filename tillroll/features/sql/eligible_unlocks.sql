-- Coupon and reward unlocks that count, with their offer's end date.
SELECT * FROM (
    SELECT 'coupon' AS offerKind, o.id AS offerId, t.id AS unlockId, t.customer_id AS customerId,
           t.created_at AS unlockedAt, t.coupon_redeem_date_time AS redeemedAt, o.end_date AS endDate
    FROM coupon_transactions t JOIN coupons o ON o.id = t.coupon_id AND o.categorization = 1
    UNION ALL
    SELECT 'reward', o.id, t.id, t.customer_id, t.created_at, t.reward_redeem_date_time, o.end_date
    FROM reward_transactions t JOIN rewards o ON o.id = t.reward_id AND o.categorization = 1
)
WHERE customerId IS NOT NULL AND unlockedAt::DATE <= DATE '2022-08-17'
