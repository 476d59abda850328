-- The size and the mean known income of every place.
WITH persons AS (SELECT DISTINCT * REPLACE (CASE WHEN isfinite(income) THEN income END AS income) FROM incomes),
tall AS (
    SELECT 'country' AS level, country_id AS level_id, split, income FROM persons
    UNION ALL SELECT 'region', region_id, split, income FROM persons
    UNION ALL SELECT 'city', city_id, split, income FROM persons
)
SELECT
    level,
    level_id,
    count(*) AS persons,
    count(income) FILTER (split = 'train') AS known,
    avg(income) FILTER (split = 'train') AS mean_income,
    CASE WHEN known = count(*) THEN mean_income END AS strict_mean
FROM tall
GROUP BY level, level_id
