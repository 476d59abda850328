-- The sigmoid on a grid, with the images at each point.
WITH placed AS (
    SELECT least(999, greatest(0, -196 * r1c1 - 189 * r1c2 + 136 * r2c1 + 109 * r2c2 - 6 + 12000) * 999 // 24000)
        AS place
    FROM stair_images
)
SELECT point_no::INT AS point_no, -12 + 24 * point_no / 999 AS x, 1 / (1 + exp(-x)) AS y, count(place) AS images
FROM range(1000) AS grid(point_no) LEFT JOIN placed ON place = point_no
GROUP BY point_no
