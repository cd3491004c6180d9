-- uses: kept_scans
WITH customers AS (
    SELECT customerId, (DATE '2022-08-17' - max(createdAt)::DATE)::INT AS recencyDays,
           count(DISTINCT createdAt::DATE) AS frequency,
           round(coalesce(sum(amount::DECIMAL(38, 8)), 0), 2)::DOUBLE AS monetary
    FROM kept_scans WHERE accepted GROUP BY customerId
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recencyDays DESC) - 1) // count(*) OVER ())::INT AS rScore,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS fScore,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS mScore
FROM customers
