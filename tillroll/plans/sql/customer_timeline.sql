-- uses: kept_scans, eligible_unlocks
WITH events(customerId, eventAt, eventType, sourceId, eventValue) AS (
    SELECT customerId, createdAt, if(accepted, 'scan_accepted', 'scan_not_accepted'), id, amount FROM kept_scans
    UNION ALL SELECT customerId, unlockedAt, offerKind || '_unlock', unlockId, NULL FROM eligible_unlocks
    UNION ALL SELECT customerId, redeemedAt, offerKind || '_redeem', unlockId, NULL FROM eligible_unlocks
    UNION ALL SELECT customer_id, created_at,
                     if(reason = 'Token Invalidated By Script', 'uninstall', 'token'), NULL, NULL FROM customer_fcm
    UNION ALL SELECT customer_id, created_at, game, id, NULL FROM game_plays
    UNION ALL SELECT user_id, created_at, kind, id, NULL FROM app_activity
    UNION ALL SELECT customer_id, created_at, ledger || if(entry_type = 1, '_credit', '_debit'), id, entry_value
              FROM ledger_entries WHERE entry_type IN (1, 2)
)
SELECT customerId, row_number() OVER history AS eventNo, eventAt, eventType, sourceId, eventValue,
       lag(eventAt) OVER history AS previousAt
FROM events WHERE customerId IS NOT NULL AND eventAt::DATE <= DATE '2022-08-17'
WINDOW history AS (PARTITION BY customerId ORDER BY eventAt, eventType, sourceId NULLS FIRST, eventValue NULLS FIRST)
