-- uses: kept_scans
WITH members AS (
    SELECT id, date_trunc('month', created_at)::DATE AS cohortMonth,
           unnest(generate_series(0, date_diff('month', cohortMonth, DATE '2022-08-01')))::INT AS monthOffset
    FROM customer_users WHERE created_at::DATE <= DATE '2022-08-17'
), active AS (
    SELECT DISTINCT customerId, date_trunc('month', createdAt) AS scanMonth FROM kept_scans
)
SELECT cohortMonth, monthOffset, count(*) AS cohortSize, count(customerId) AS activeCustomers,
       count(customerId) / count(*) AS retention
FROM members LEFT JOIN active ON customerId = id AND scanMonth = cohortMonth + to_months(monthOffset)
GROUP BY cohortMonth, monthOffset
