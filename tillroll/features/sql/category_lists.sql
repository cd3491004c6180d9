-- Each stored retailer with the ids of its category list; null when the list is unreadable.
WITH stripped AS (
    SELECT *, regexp_replace(regexp_replace(retailer_category_id, '^\[+', ''), '\]+$', '') AS inside
    FROM retailers
), decoded AS (
    SELECT *, [CASE WHEN regexp_full_match(token, ' *[+-]?[0-9]+ *') THEN try_cast(token AS BIGINT) END
               FOR token IN string_split(inside, ',')] AS tokens
    FROM stripped
)
SELECT id, retailer_name, mall_id, retailer_category_id,
       CASE WHEN inside = '' THEN [] WHEN list_count(tokens) = len(tokens) THEN tokens END AS ids
FROM decoded
