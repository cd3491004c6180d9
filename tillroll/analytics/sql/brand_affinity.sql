-- uses: store_purchases
WITH shoppers AS (
    SELECT *, count(*) OVER (PARTITION BY brand) AS customers
    FROM (SELECT DISTINCT customerId, retailerName AS brand FROM store_purchases WHERE retailerName IS NOT NULL)
)
SELECT a.brand AS brandA, b.brand AS brandB, a.customers AS customersA, b.customers AS customersB,
       count(*) AS sharedCustomers,
       count(*) * (SELECT count(DISTINCT customerId) FROM shoppers) / (a.customers * b.customers) AS lift
FROM shoppers a JOIN shoppers b ON a.customerId = b.customerId AND a.brand < b.brand
GROUP BY a.brand, b.brand, a.customers, b.customers HAVING count(*) >= 5
