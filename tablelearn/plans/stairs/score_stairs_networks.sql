-- The hidden units and the output of the three given networks.
WITH inputs AS (
    SELECT image_id, 'two' AS network, [3, 3] AS weights, -1 AS bias, [
        0.002 * r1c1 - 0.05 * r1c2 + 0.012 * (r2c1 + r2c2) - 0.05,
        0.002 * r1c2 - 0.05 * r1c1 + 0.012 * (r2c1 + r2c2) - 0.05
    ] AS sums FROM stair_images
    UNION ALL SELECT image_id, 'three', [3, 3, 3], -4, [
        0.2 * (r2c1 + r2c2) - 0.5, 0.1 * (r1c1 - r1c2) - 0.05, 0.01 * r1c2 - 0.1 * r1c1 - 0.05
    ] FROM stair_images
    UNION ALL SELECT image_id, 'six', [8, 1, 1, -8, -1, -1], -2, [
        0.06 * (r2c1 + r2c2) - 3, 0.06 * r1c1 - 0.4 * r1c2 - 1.5, 0.06 * r1c2 - 0.4 * r1c1 - 1.5,
        0.06 * (r2c1 + r2c2) - 10, 0.06 * r1c1 - 0.4 * r1c2 - 3.5, 0.06 * r1c2 - 0.4 * r1c1 - 3.5
    ] FROM stair_images
),
units AS (SELECT *, [1 / (1 + exp(-z)) FOR z IN sums] AS hidden FROM inputs)
SELECT
    image_id,
    network,
    hidden,
    1 / (1 + exp(-list_dot_product(hidden, weights::DOUBLE[]) - bias)) AS prob_stairs,
    prob_stairs > 0.5 AS predicted_stairs
FROM units
