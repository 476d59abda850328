-- One row per pixel.
SELECT
    image_id,
    unnest(['R1C1', 'R1C2', 'R2C1', 'R2C2']) AS pixel,
    unnest([1, 1, 2, 2]) AS row_no,
    unnest([1, 2, 1, 2]) AS col_no,
    unnest([r1c1, r1c2, r2c1, r2c2]) AS intensity,
    ['Not Stairs', 'Stairs'][is_stairs + 1] AS label,
    unnest(['x1 = ' || r1c1, 'x2 = ' || r1c2, 'x3 = ' || r2c1, 'x4 = ' || r2c2]) AS caption
FROM stair_images
