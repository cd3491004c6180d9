-- uses: aligned_families
SELECT coalesce(u.id, f.customerId) AS customerId,
       CASE WHEN u.id IS NULL THEN 'activity_only' ELSE 'profile_only' END AS side,
       coalesce(f.scanCount, 0) AS scanCount
FROM customer_users u FULL JOIN aligned_families f ON f.customerId = u.id
WHERE u.id IS NULL OR f.customerId IS NULL
