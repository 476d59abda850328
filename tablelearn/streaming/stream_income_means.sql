-- The training count and mean income of every place.
WITH persons AS (SELECT DISTINCT * REPLACE (CASE WHEN isfinite(income) THEN income END AS income) FROM incomes),
tall AS (
    SELECT 'country' AS level, country_id AS level_id, split, income FROM persons
    UNION ALL SELECT 'region', region_id, split, income FROM persons
    UNION ALL SELECT 'city', city_id, split, income FROM persons
)
SELECT level, level_id, count(*) AS persons, avg(income) AS mean_income
FROM tall
WHERE split = 'train' AND income IS NOT NULL
GROUP BY level, level_id
