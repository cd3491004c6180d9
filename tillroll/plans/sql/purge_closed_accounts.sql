WITH cells(sourceTable, sourceColumn, account, latest) AS (
    SELECT 'customer_users', 'id', id, greatest(created_at, last_login) FROM customer_users
    UNION ALL SELECT 'customer_scans', 'customer_id', customer_id, created_at FROM customer_scans
    UNION ALL SELECT 'customer_fcm', 'customer_id', customer_id, created_at FROM customer_fcm
    UNION ALL SELECT 'coupon_transactions', 'customer_id', customer_id, greatest(created_at, coupon_redeem_date_time)
              FROM coupon_transactions
    UNION ALL SELECT 'reward_transactions', 'customer_id', customer_id, greatest(created_at, reward_redeem_date_time)
              FROM reward_transactions
    UNION ALL SELECT 'game_plays', 'customer_id', customer_id, created_at FROM game_plays
    UNION ALL SELECT 'app_activity', 'user_id', user_id, created_at FROM app_activity
    UNION ALL SELECT 'ledger_entries', 'customer_id', customer_id, created_at FROM ledger_entries
    UNION ALL SELECT 'ledger_entries', 'referred_id', referred_id, NULL FROM ledger_entries
), due AS (
    SELECT id FROM customer_users WHERE is_active = 0 EXCEPT SELECT account FROM cells WHERE latest >= DATE '2021-09-01'
), fates AS (
    SELECT sourceTable, sourceColumn, account, due.id IS NOT NULL AS erased,
           NOT (erased AND sourceTable IN ('customer_users', 'customer_fcm')) AS stays
    FROM cells LEFT JOIN due ON due.id = account
), links(sourceTable, sourceColumn) AS (
    VALUES ('customer_users', 'id'), ('customer_scans', 'customer_id'), ('customer_fcm', 'customer_id'),
           ('coupon_transactions', 'customer_id'), ('reward_transactions', 'customer_id'),
           ('game_plays', 'customer_id'), ('app_activity', 'user_id'),
           ('ledger_entries', 'customer_id'), ('ledger_entries', 'referred_id')
)
SELECT sourceTable, sourceColumn, count(*) FILTER (erased) AS erasedRows,
       count(DISTINCT account) FILTER (erased) AS erasedAccounts, count(*) FILTER (stays) AS rowsAfter,
       count(*) FILTER (stays AND (erased OR account IS NULL)) AS nullsAfter,
       count(DISTINCT account) FILTER (NOT erased) AS customersAfter
FROM links LEFT JOIN fates USING (sourceTable, sourceColumn) GROUP BY ALL
