-- uses: store_purchases
WITH sales AS (
    SELECT mallId, date_trunc('month', createdAt)::DATE AS scanMonth, retailerId, retailerName,
           round(coalesce(sum(amount::DECIMAL(38, 8)), 0), 2) AS amount
    FROM store_purchases WHERE mallId IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY mallId, scanMonth ORDER BY amount DESC, retailerId))::INT AS salesRank,
           amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY mallId, scanMonth), 0)::DOUBLE AS mallShare
    FROM sales
)
SELECT r.mallId, r.scanMonth, r.salesRank, r.retailerId, r.retailerName, r.amount::DOUBLE AS amount, r.mallShare,
       p.salesRank AS previousRank
FROM ranked r
LEFT JOIN ranked p
    ON p.mallId = r.mallId AND p.retailerId = r.retailerId AND p.scanMonth + INTERVAL 1 MONTH = r.scanMonth
WHERE r.salesRank <= 10
