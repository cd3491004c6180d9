-- uses: bill_claims
WITH RECURSIVE tokens AS (
    SELECT customerId, 'bill ' || retailerId || ' ' || billNumber AS token FROM bill_claims
    UNION
    SELECT id, 'email ' || translate(trim(email, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    FROM customer_users WHERE contains(email, '@')
), links AS (
    SELECT DISTINCT a.customerId AS one, b.customerId AS other
    FROM tokens a JOIN tokens b ON a.token = b.token AND a.customerId <> b.customerId
), reach AS (
    SELECT one AS origin, one AS customerId FROM links GROUP BY one HAVING one < min(other)
    UNION
    SELECT origin, other FROM reach JOIN links ON one = customerId AND other > origin
)
SELECT *, count(*) OVER (PARTITION BY ringId) AS ringSize
FROM (SELECT customerId, min(origin) AS ringId FROM reach GROUP BY customerId)
