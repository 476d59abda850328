-- The sigmoid perceptron's mean and worst loss.
WITH losses AS (
    SELECT
        split,
        (-196 * r1c1 - 189 * r1c2 + 136 * r2c1 + 109 * r2c2 - 6) / 1000 AS z,
        ln(1 + exp((1 - 2 * is_stairs) * z)) AS loss
    FROM stair_images
    WHERE is_stairs IS NOT NULL
)
SELECT split, count(*) AS images, avg(loss) AS cross_entropy, max(loss) AS worst_loss FROM losses GROUP BY split
