-- All games as numbers.
WITH levels AS (
    SELECT opponent AS opponent_level, (row_number() OVER (ORDER BY opponent))::INT AS opponent_code
    FROM games
    WHERE split = 'train' AND opponent IS NOT NULL
    GROUP BY opponent
)
SELECT
    game_id, split, opponent_level, opponent_code, opp_rk,
    at_home::INT AS home, expert1_pred_win::INT AS expert1, expert2_pred_win::INT AS expert2, won::INT AS label
FROM games LEFT JOIN levels ON opponent = opponent_level
