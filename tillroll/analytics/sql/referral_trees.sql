WITH RECURSIVE parents AS (
    SELECT referred_id AS customerId, first(customer_id ORDER BY created_at NULLS LAST, customer_id) AS parentId
    FROM ledger_entries WHERE ledger = 'points' AND credit_type = 12 AND customer_id <> referred_id
    GROUP BY referred_id
), trees AS (
    SELECT DISTINCT parentId AS customerId, parentId AS rootId, 0 AS depth
    FROM parents WHERE parentId NOT IN (SELECT customerId FROM parents)
    UNION ALL
    SELECT p.customerId, rootId, depth + 1 FROM trees t JOIN parents p ON p.parentId = t.customerId
)
SELECT customerId, parentId, rootId, depth, nullif(count(rootId) OVER (PARTITION BY rootId), 0) AS treeSize
FROM parents FULL JOIN trees USING (customerId)
