-- uses: scan_features_by_cutoff
WITH watched AS (
    SELECT cutoff, customerId, feature, value
    FROM (SELECT * REPLACE (isRisky::VARCHAR AS isRisky) FROM scan_features_by_cutoff)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (
        isRisky, preferredCategory1, preferredCategory2, preferredCategory3,
        preferredretailer1, preferredretailer2, preferredretailer3
    ))
)
SELECT n.customerId, n.feature, o.value AS oldValue, n.value AS newValue, o.customerId IS NULL AS isNew
FROM watched n
LEFT JOIN watched o ON o.cutoff = DATE '2022-07-17' AND o.customerId = n.customerId AND o.feature = n.feature
WHERE n.cutoff = DATE '2022-08-17' AND o.value IS DISTINCT FROM n.value
