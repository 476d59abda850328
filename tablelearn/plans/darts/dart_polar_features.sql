-- Polar coordinates, and the position turned by a rotation matrix.
WITH located AS (
    SELECT throw_id, x_coord AS x, y_coord AS y FROM dart_throws WHERE isfinite(x_coord) AND isfinite(y_coord)
)
SELECT
    throw_id,
    sqrt(x * x + y * y) AS dist_from_center,
    CASE WHEN y <> 0 THEN atan2(y, x) WHEN x < 0 THEN pi() WHEN x >= 0 THEN 0 END AS angle,
    CASE WHEN x IS NOT NULL THEN greatest(1, round_even(10 * dist_from_center, 0)) END AS ring,
    x * cos(pi() / 20) - y * sin(pi() / 20) AS turned_x,
    x * sin(pi() / 20) + y * cos(pi() / 20) AS turned_y
FROM dart_throws LEFT JOIN located USING (throw_id)
