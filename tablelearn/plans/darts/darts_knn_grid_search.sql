-- The fold accuracies of every k from 1 to 30, by comparing every pair.
WITH located AS (SELECT * FROM dart_throws WHERE isfinite(x_coord) AND isfinite(y_coord)),
train AS (
    SELECT *, (1 + (row_number() OVER (ORDER BY competitor, throw_id) - 1) % 5)::INT AS fold
    FROM located
    WHERE split = 'train' AND competitor IS NOT NULL
),
nearest AS (
    SELECT q.throw_id, t.competitor AS candidate,
        rank() OVER (
            PARTITION BY q.throw_id
            ORDER BY (q.x_coord - t.x_coord) * (q.x_coord - t.x_coord)
                + (q.y_coord - t.y_coord) * (q.y_coord - t.y_coord)
        ) AS place
    FROM train q JOIN train t ON q.fold <> t.fold
    QUALIFY place <= 30
),
winners AS (
    SELECT throw_id, k, candidate AS predicted
    FROM (SELECT *, unnest(generate_series(place, 30)) AS k FROM nearest)
    GROUP BY throw_id, k, candidate
    QUALIFY row_number() OVER (PARTITION BY throw_id, k ORDER BY count(*) DESC, candidate) = 1
),
scored AS (
    SELECT
        k::INT AS k,
        fold,
        count(*) AS throws,
        count(*) FILTER (predicted = competitor) AS correct,
        avg(correct / throws) OVER (PARTITION BY k) AS score
    FROM (SELECT *, unnest(generate_series(1, 30)) AS k FROM train) LEFT JOIN winners USING (throw_id, k)
    GROUP BY k, fold
)
SELECT *, k = (SELECT min(k) FROM scored WHERE score >= (SELECT max(score) FROM scored) - 1e-12) AS is_best
FROM scored
