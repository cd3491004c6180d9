-- uses: scan_fates
SELECT coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS scanMonth, fate, count(*) AS scans,
       count(DISTINCT customer_id) AS customers, coalesce(sum(amount), 0) AS amount
FROM scan_fates GROUP BY scanMonth, fate
