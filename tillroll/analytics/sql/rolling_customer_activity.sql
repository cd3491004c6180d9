-- uses: kept_scans
WITH scans AS (
    SELECT *, createdAt::DATE AS day FROM kept_scans WHERE accepted
), visits AS (
    SELECT DISTINCT customerId, day AS visitDate FROM scans
)
SELECT customerId, visitDate, count(*) FILTER (visitDate - day < 30) AS scans30,
       count(DISTINCT day) FILTER (visitDate - day < 30) AS visits30,
       count(DISTINCT retailerId) FILTER (visitDate - day < 90) AS retailers90,
       coalesce(sum(amount) FILTER (visitDate - day < 30), 0) AS amount30,
       coalesce(sum(amount) FILTER (visitDate - day < 90), 0) AS amount90,
       coalesce(sum(amount), 0) AS amountToDate
FROM visits JOIN scans USING (customerId)
WHERE day <= visitDate
GROUP BY customerId, visitDate
