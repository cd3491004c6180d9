WITH actions AS (
    SELECT user_id AS customerId, kind, count(*) AS n, count(id) AS numbered
    FROM app_activity WHERE kind IN ('notification_click', 'transfer', 'news_feed') AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT customerId, max(n) FILTER (kind = 'notification_click') AS notificationClicked,
       max(numbered) FILTER (kind = 'transfer') AS delightTransfer,
       max(numbered) FILTER (kind = 'news_feed') AS newsFeedInteraction
FROM actions GROUP BY customerId
