-- The vote of the ten nearest training throws, by comparing every pair.
WITH located AS (SELECT * FROM dart_throws WHERE isfinite(x_coord) AND isfinite(y_coord)),
train AS (SELECT * FROM located WHERE split = 'train' AND competitor IS NOT NULL),
nearest AS (
    SELECT q.throw_id, t.competitor AS candidate,
        rank() OVER (
            PARTITION BY q.throw_id
            ORDER BY (q.x_coord - t.x_coord) * (q.x_coord - t.x_coord)
                + (q.y_coord - t.y_coord) * (q.y_coord - t.y_coord)
        ) AS place
    FROM located q JOIN train t ON q.split = 'test'
    QUALIFY place <= 10
),
winners AS (
    SELECT throw_id, candidate AS predicted, count(*) AS votes, sum(count(*)) OVER (PARTITION BY throw_id) AS voters
    FROM nearest
    GROUP BY throw_id, candidate
    QUALIFY row_number() OVER (PARTITION BY throw_id ORDER BY votes DESC, candidate) = 1
)
SELECT throw_id, competitor, predicted, coalesce(votes, 0) AS votes, coalesce(voters, 0)::BIGINT AS voters
FROM located LEFT JOIN winners USING (throw_id)
WHERE split = 'test'
