-- The two-unit network's score of every image.
WITH scored AS (
    SELECT *,
        1 / (1 + exp(-(0.002 * r1c1 - 0.05 * r1c2 + 0.012 * r2c1 + 0.012 * r2c2 - 0.05))) AS left_unit,
        1 / (1 + exp(-(0.002 * r1c2 - 0.05 * r1c1 + 0.012 * r2c1 + 0.012 * r2c2 - 0.05))) AS right_unit,
        1 / (1 + exp(-(3 * left_unit + 3 * right_unit - 1))) AS prob_stairs
    FROM stair_images
)
SELECT image_id, prob_stairs, prob_stairs > 0.5 AS predicted_stairs FROM scored
