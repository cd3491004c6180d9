-- uses: category_lists
SELECT e.retailerId, e.listPosition::INT AS listPosition, e.categoryId, c.category_name AS categoryName
FROM (
    SELECT id AS retailerId, generate_subscripts(ids, 1) AS listPosition, unnest(ids) AS categoryId
    FROM category_lists
) e LEFT JOIN categories c ON c.id = e.categoryId
