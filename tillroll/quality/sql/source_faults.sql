-- uses: parsed_scans, category_lists
WITH examined AS (
    SELECT * FROM parsed_scans WHERE created_at::DATE <= DATE '2022-08-17' AND response <> 6
)
SELECT 'customer_scans' AS sourceTable, id, 'bad_amount' AS fault, bill_total AS rawValue
FROM examined WHERE amount IS NULL
UNION ALL
SELECT 'customer_scans', id, 'bad_retailer_id', retailer_id FROM examined WHERE retailerId IS NULL
UNION ALL
SELECT 'retailers', r.id,
       CASE WHEN r.retailer_category_id IS NULL THEN 'null_list'
            WHEN r.ids IS NULL THEN 'bad_token'
            WHEN len(r.ids) = 0 THEN NULL
            WHEN c.id IS NULL THEN 'unknown_category'
            WHEN c.category_name IS NULL THEN 'unnamed_category' END AS fault,
       r.retailer_category_id
FROM category_lists r LEFT JOIN categories c ON c.id = r.ids[1]
WHERE fault IS NOT NULL
