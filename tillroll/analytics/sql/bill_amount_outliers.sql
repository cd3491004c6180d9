-- uses: store_purchases
WITH bills AS (
    SELECT * FROM store_purchases WHERE amount > 0
), quartiles AS (
    SELECT retailerId, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
    FROM bills GROUP BY retailerId HAVING count(*) >= 10
)
SELECT id, customerId, retailerId, amount, q3 + 3 * (q3 - q1) AS fence
FROM bills JOIN quartiles USING (retailerId)
WHERE amount - fence > 0.001
