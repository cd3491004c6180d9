-- uses: bill_claims
SELECT retailerId, billNumber, id AS scanId, customerId, createdAt,
       count(*) OVER (PARTITION BY retailerId, billNumber) AS claims
FROM bill_claims
QUALIFY row_number() OVER (PARTITION BY retailerId, billNumber ORDER BY createdAt, id) = 1
