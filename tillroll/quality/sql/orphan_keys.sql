WITH to_customers (sourceTable, sourceColumn, key) AS (
    SELECT 'customer_scans', 'customer_id', customer_id FROM customer_scans
    UNION ALL SELECT 'customer_fcm', 'customer_id', customer_id FROM customer_fcm
    UNION ALL SELECT 'coupon_transactions', 'customer_id', customer_id FROM coupon_transactions
    UNION ALL SELECT 'reward_transactions', 'customer_id', customer_id FROM reward_transactions
    UNION ALL SELECT 'game_plays', 'customer_id', customer_id FROM game_plays
    UNION ALL SELECT 'app_activity', 'user_id', user_id FROM app_activity
    UNION ALL SELECT 'ledger_entries', 'customer_id', customer_id FROM ledger_entries
    UNION ALL SELECT 'ledger_entries', 'referred_id', referred_id FROM ledger_entries
), pointers AS (
    SELECT *, key NOT IN (SELECT id FROM customer_users) AS dangling, 1 AS present FROM to_customers
    UNION ALL
    SELECT 'coupon_transactions', 'coupon_id', coupon_id, coupon_id NOT IN (SELECT id FROM coupons), 1
    FROM coupon_transactions
    UNION ALL
    SELECT 'reward_transactions', 'reward_id', reward_id, reward_id NOT IN (SELECT id FROM rewards), 1
    FROM reward_transactions
), links (sourceTable, sourceColumn) AS (
    VALUES ('customer_scans', 'customer_id'), ('customer_fcm', 'customer_id'),
           ('coupon_transactions', 'customer_id'), ('coupon_transactions', 'coupon_id'),
           ('reward_transactions', 'customer_id'), ('reward_transactions', 'reward_id'),
           ('game_plays', 'customer_id'), ('app_activity', 'user_id'),
           ('ledger_entries', 'customer_id'), ('ledger_entries', 'referred_id')
)
SELECT sourceTable, sourceColumn, count(present) AS totalRows, count(present) - count(key) AS nullRows,
       count(key) FILTER (dangling) AS orphanRows, count(DISTINCT key) FILTER (dangling) AS orphanKeys
FROM links LEFT JOIN pointers USING (sourceTable, sourceColumn)
GROUP BY sourceTable, sourceColumn
