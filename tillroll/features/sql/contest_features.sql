SELECT customer_id AS customerId, count(*) AS scanwinParticipation, sum(is_awarded)::BIGINT AS scanwinCompletion
FROM game_plays WHERE game = 'scan_win' AND customer_id IS NOT NULL
GROUP BY customer_id
