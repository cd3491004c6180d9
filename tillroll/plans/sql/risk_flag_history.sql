-- uses: kept_scans
WITH days AS (
    SELECT customerId, createdAt::DATE AS day, count(*) AS scans, count(*) FILTER (response = 4) AS lost
    FROM kept_scans GROUP BY ALL
), flags AS (
    SELECT customerId, day,
           (round_even(sum(lost) OVER w / sum(scans) OVER w * 100, 0) / 100 >= 0.25 AND count(*) OVER w <= 3)::INT
               AS isRisky
    FROM days WINDOW w AS (PARTITION BY customerId ORDER BY day)
), turns AS (
    SELECT * FROM flags QUALIFY isRisky IS DISTINCT FROM lag(isRisky) OVER (PARTITION BY customerId ORDER BY day)
)
SELECT customerId, day AS validFrom, lead(day) OVER (PARTITION BY customerId ORDER BY day) AS validTo, isRisky
FROM turns
