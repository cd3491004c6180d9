-- uses: parsed_scans, retailer_dimension
SELECT s.id, s.customer_id AS customerId, s.created_at AS createdAt, s.response,
       s.response IN (1, 3, 5) AS accepted, s.amount, s.mall_id AS mallId,
       r.retailerId, r.retailerName, r.retailerCategoryId, r.retailerCategory
FROM parsed_scans s JOIN retailer_dimension r ON r.retailerId = s.retailerId
WHERE s.customer_id IS NOT NULL AND s.created_at::DATE <= DATE '2022-08-17' AND s.response <> 6
