-- uses: store_purchases
WITH RECURSIVE shoppers AS (
    SELECT DISTINCT customerId, retailerName AS brand FROM store_purchases WHERE retailerName IS NOT NULL
), singles AS (
    SELECT brand, list(customerId) AS holders,
           (SELECT greatest(5, (count(DISTINCT customerId) + 99) // 100) FROM shoppers) AS needed
    FROM shoppers GROUP BY brand
), sets AS (
    SELECT [brand] AS members, holders FROM singles WHERE len(holders) >= needed
    UNION ALL
    SELECT list_append(members, brand), list_intersect(sets.holders, singles.holders) AS shared
    FROM sets JOIN singles ON brand > members[-1] AND len(singles.holders) >= needed
    WHERE len(shared) >= needed
)
SELECT array_to_string(members, '|') AS brands, len(members)::INT AS setSize, len(holders) AS customers
FROM sets WHERE len(members) > 1
