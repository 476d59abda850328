-- The gradient of the mean training loss by the chain rule, and one step against it.
WITH forward AS (
    SELECT *,
        1 / (1 + exp(-(
            -0.004689827 - 0.002557522 * r1c1 + 0.001457067 * r1c2 + 0.008164156 * r2c1 - 0.005966362 * r2c2
        ))) AS hidden_1,
        1 / (1 + exp(-(
            0.007967793 + 0.008893506 * r1c1 + 0.003215956 * r1c2 + 0.002582281 * r2c1 - 0.008764274 * r2c2
        ))) AS hidden_2,
        exp(-0.005880509 - 0.006468865 * hidden_1 + 0.003740457 * hidden_2) AS stairs,
        exp(-0.002317926 + 0.00539682852 * hidden_1 - 0.00004601516 * hidden_2) AS not_stairs,
        stairs / (stairs + not_stairs) AS prob_stairs
    FROM stair_images
),
errors AS (SELECT *, prob_stairs - is_stairs AS e FROM forward WHERE split = 'train' AND is_stairs IS NOT NULL),
units AS (
    SELECT 1 AS layer, 1 AS unit, e * (-0.006468865 - 0.00539682852) * hidden_1 * (1 - hidden_1) AS delta,
        [1, r1c1, r1c2, r2c1, r2c2]::DOUBLE[] AS inputs,
        [-0.004689827, -0.002557522, 0.001457067, 0.008164156, -0.005966362]::DOUBLE[] AS weights
    FROM errors
    UNION ALL SELECT 1, 2, e * (0.003740457 + 0.00004601516) * hidden_2 * (1 - hidden_2),
        [1, r1c1, r1c2, r2c1, r2c2], [0.007967793, 0.008893506, 0.003215956, 0.002582281, -0.008764274]
    FROM errors
    UNION ALL SELECT 2, 1, e, [1, hidden_1, hidden_2], [-0.005880509, -0.006468865, 0.003740457] FROM errors
    UNION ALL SELECT 2, 2, -e, [1, hidden_1, hidden_2], [-0.002317926, 0.00539682852, -0.00004601516] FROM errors
)
SELECT layer, unit, input_no, avg(delta * x) AS gradient, weight - 0.1 * gradient AS new_weight
FROM (
    SELECT *, (generate_subscripts(inputs, 1) - 1)::INT AS input_no, unnest(inputs) AS x, unnest(weights) AS weight
    FROM units
)
GROUP BY layer, unit, input_no, weight
