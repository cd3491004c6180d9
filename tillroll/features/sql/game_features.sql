WITH plays AS (
    SELECT customer_id AS customerId, game, count(id) AS n
    FROM game_plays
    WHERE game IN ('scratch_card', 'spin_wheel') AND customer_id IS NOT NULL AND created_at::DATE <= DATE '2022-08-17'
    GROUP BY ALL
)
SELECT customerId, max(n) FILTER (game = 'scratch_card') AS scardUsed, max(n) FILTER (game = 'spin_wheel') AS swheelUsed
FROM plays GROUP BY customerId
