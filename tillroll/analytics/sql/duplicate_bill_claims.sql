-- uses: bill_claims
SELECT retailerId, billNumber, count(*) AS claims, count(DISTINCT customerId) AS customers,
       count(*) FILTER (accepted) AS acceptedClaims, first(id ORDER BY createdAt, id) AS firstScanId,
       coalesce(sum(amount) FILTER (accepted AND place > 1), 0) AS excessAmount
FROM (
    SELECT *, row_number() OVER (PARTITION BY retailerId, billNumber, accepted ORDER BY createdAt, id) AS place
    FROM bill_claims
)
GROUP BY retailerId, billNumber HAVING count(*) > 1
