-- Both perceptrons before and after darkening the bottom left pixel.
WITH sums AS (
    SELECT *,
        least(60, 255 - r2c1) AS rise,
        -19 * r1c1 - 16 * r1c2 + 20 * r2c1 + 23 * r2c2 + 3 AS linear_sum,
        -196 * r1c1 - 189 * r1c2 + 136 * r2c1 + 109 * r2c2 - 6 AS sigmoid_sum
    FROM stair_images
)
SELECT
    image_id,
    r2c1 + rise AS r2c1_after,
    linear_sum / 10000 AS linear_before,
    (linear_sum + 20 * rise) / 10000 AS linear_after,
    20 * rise / 10000 AS linear_change,
    1 / (1 + exp(-sigmoid_sum / 1000)) AS prob_before,
    1 / (1 + exp(-(sigmoid_sum + 136 * rise) / 1000)) AS prob_after,
    sigmoid_sum <= 0 AND sigmoid_sum + 136 * rise > 0 AS flipped
FROM sums
