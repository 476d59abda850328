-- The throws in one of the three zones.
SELECT
    throw_id, x_coord, y_coord, competitor,
    CASE
        WHEN x_coord * x_coord + y_coord * y_coord > 0.81 THEN 'outer'
        WHEN x_coord * x_coord + y_coord * y_coord >= 0.49 THEN 'ring'
        WHEN abs(x_coord) <= 0.275 AND abs(y_coord) <= 0.6 THEN 'box'
    END AS "zone"
FROM dart_throws
WHERE isfinite(x_coord) AND isfinite(y_coord) AND "zone" IS NOT NULL
