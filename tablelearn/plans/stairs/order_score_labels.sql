-- The distinct captions in order of score, with the rounding done in integers.
WITH scored AS (
    SELECT *,
        -19 * r1c1 - 16 * r1c2 + 20 * r2c1 + 23 * r2c2 + 3 AS total,
        (abs(total) + 49 + abs(total) // 100 % 2) // 100 AS hundredths
    FROM stair_images
)
SELECT
    printf(
        'x = [%d, %d, %d, %d]%sŷ = %s%d.%02d → %s',
        r1c1, r1c2, r2c1, r2c2, chr(10),
        CASE WHEN total < 0 AND hundredths > 0 THEN '-' ELSE '' END, hundredths // 100, hundredths % 100,
        CASE WHEN total > 0 THEN 'Stairs' ELSE 'Not Stairs' END
    ) AS caption,
    total / 10000 AS score,
    count(*) AS images,
    row_number() OVER (ORDER BY total, min(image_id)) AS level_no
FROM scored
GROUP BY caption, total
