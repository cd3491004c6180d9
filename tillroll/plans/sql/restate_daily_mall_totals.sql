-- uses: kept_scans
SELECT createdAt::DATE AS scanDate, mallId, count(*) AS scans, count(*) FILTER (late) AS lateScans,
       coalesce(sum(amount) FILTER (accepted), 0) AS acceptedAmount,
       coalesce(sum(amount) FILTER (accepted AND late), 0) AS lateAmount
FROM (SELECT k.*, s.received_at::DATE > k.createdAt::DATE AS late FROM kept_scans k JOIN customer_scans s USING (id))
WHERE mallId IS NOT NULL
GROUP BY scanDate, mallId
