-- uses: activity_features
WITH numbers AS (
    SELECT * EXCLUDE (
        customerId, preferredMallId, userName, firstName, lastName, lastLogin, email, gender, dob, source, tierId,
        isActive, firstScan, lastScan, preferredCategory1, preferredCategory2, preferredCategory3,
        preferredretailer1, preferredretailer2, preferredretailer3
    ) FROM activity_features
), padded AS (
    -- The extra row gives every feature a group, even in an empty table.
    SELECT COLUMNS(*)::DOUBLE, 1 AS present FROM numbers UNION ALL BY NAME SELECT NULL AS present
)
SELECT feature, count(value) AS filledRows, count(present) - count(value) AS nullRows,
       count(*) FILTER (value = 0) AS zeroRows, min(value) AS minValue, max(value) AS maxValue,
       avg(value) AS meanValue, median(value) AS medianValue
FROM padded UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (present))))
GROUP BY feature
