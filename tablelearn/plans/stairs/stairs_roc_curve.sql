-- The linear perceptron's ROC curve.
SELECT DISTINCT
    split,
    threshold,
    (sum(is_stairs) OVER downwards)::BIGINT AS true_pos,
    (sum(1 - is_stairs) OVER downwards)::BIGINT AS false_pos,
    true_pos / nullif(sum(is_stairs) OVER (PARTITION BY split), 0) AS tpr,
    false_pos / nullif(sum(1 - is_stairs) OVER (PARTITION BY split), 0) AS fpr
FROM (SELECT *, (-19 * r1c1 - 16 * r1c2 + 20 * r2c1 + 23 * r2c2 + 3)::BIGINT AS threshold FROM stair_images)
WHERE is_stairs IS NOT NULL
WINDOW downwards AS (PARTITION BY split ORDER BY threshold DESC)
