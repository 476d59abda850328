-- Both perceptrons' scores of every image.
SELECT
    image_id,
    (-19 * r1c1 - 16 * r1c2 + 20 * r2c1 + 23 * r2c2 + 3) / 10000 AS linear_score,
    linear_score > 0 AS linear_stairs,
    (-196 * r1c1 - 189 * r1c2 + 136 * r2c1 + 109 * r2c2 - 6) / 1000 AS z,
    1 / (1 + exp(-z)) AS prob_stairs,
    z > 0 AS sigmoid_stairs
FROM stair_images
