-- uses: kept_scans
WITH uninstalls AS (
    SELECT customer_id AS customerId, min(created_at)::DATE AS uninstallDate
    FROM customer_fcm WHERE reason = 'Token Invalidated By Script' AND customer_id IS NOT NULL
    GROUP BY customer_id HAVING uninstallDate <= DATE '2022-07-18'
), nearby AS (
    SELECT u.*, k.amount, k.createdAt::DATE - uninstallDate AS days
    FROM uninstalls u LEFT JOIN kept_scans k ON k.customerId = u.customerId AND k.accepted
)
SELECT customerId, uninstallDate,
       count(*) FILTER (days BETWEEN -30 AND -1) AS scansBefore, count(*) FILTER (days BETWEEN 1 AND 30) AS scansAfter,
       coalesce(sum(amount) FILTER (days BETWEEN -30 AND -1), 0) AS amountBefore,
       coalesce(sum(amount) FILTER (days BETWEEN 1 AND 30), 0) AS amountAfter
FROM nearby GROUP BY customerId, uninstallDate
