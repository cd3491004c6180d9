SELECT customer_id AS customerId, count(DISTINCT device) AS Number_devices,
       count(*) FILTER (reason = 'Token Invalidated By Script') AS uninstallCount,
       (count(DISTINCT device) >= 2)::INT AS isMultiSource
FROM customer_fcm
WHERE customer_id IS NOT NULL AND created_at::DATE <= DATE '2022-08-17'
GROUP BY customer_id
