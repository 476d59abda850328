-- The test images by true and predicted class.
SELECT
    truth,
    predicted,
    count(image_id) AS images,
    sum(images) FILTER (truth <> predicted) OVER same / nullif(sum(images) OVER same, 0) AS class_error
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(truth, predicted)
LEFT JOIN stair_images
    ON split = 'test' AND is_stairs = truth
    AND (-19 * r1c1 - 16 * r1c2 + 20 * r2c1 + 23 * r2c2 + 3 > 0)::INT = predicted
GROUP BY truth, predicted
WINDOW same AS (PARTITION BY truth)
