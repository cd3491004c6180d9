-- uses: category_lists
SELECT r.id AS retailerId, r.retailer_name AS retailerName, r.mall_id AS retailerMallId,
       r.retailer_category_id AS retailerCategoryId,
       CASE WHEN len(r.ids) = 0 THEN 'No_Category' ELSE c.category_name END AS retailerCategory
FROM category_lists r LEFT JOIN categories c ON c.id = r.ids[1]
WHERE r.id NOT IN (99999999, 99999998)
UNION ALL SELECT 99999999, 'Not Available', NULL, NULL, 'Not Available'
UNION ALL SELECT 99999998, 'Promotional', NULL, NULL, 'Promotional'
