-- The accuracy of the three given classifiers.
WITH scored AS (
    SELECT *,
        1 / (1 + exp(-(0.002 * r1c1 - 0.05 * r1c2 + 0.012 * r2c1 + 0.012 * r2c2 - 0.05))) AS left_unit,
        1 / (1 + exp(-(0.002 * r1c2 - 0.05 * r1c1 + 0.012 * r2c1 + 0.012 * r2c2 - 0.05))) AS right_unit,
        1 / (1 + exp(-(3 * left_unit + 3 * right_unit - 1))) AS prob_stairs
    FROM stair_images
),
verdicts AS (
    SELECT
        split,
        is_stairs,
        unnest(['linear', 'sigmoid', 'network']) AS model,
        unnest([
            -19 * r1c1 - 16 * r1c2 + 20 * r2c1 + 23 * r2c2 + 3 > 0,
            -196 * r1c1 - 189 * r1c2 + 136 * r2c1 + 109 * r2c2 - 6 > 0,
            prob_stairs > 0.5
        ])::INT AS predicted
    FROM scored
    WHERE is_stairs IS NOT NULL
)
SELECT
    model, split, count(*) AS images, count(*) FILTER (predicted = is_stairs) AS correct, correct / images AS accuracy
FROM verdicts
GROUP BY model, split
