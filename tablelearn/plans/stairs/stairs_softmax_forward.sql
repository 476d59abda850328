-- The untrained softmax network, run forward.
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
)
SELECT
    image_id, hidden_1, hidden_2, prob_stairs, 1 - prob_stairs AS prob_not_stairs,
    CASE WHEN stairs >= not_stairs THEN 'Stairs' ELSE 'Not Stairs' END AS predicted
FROM forward
