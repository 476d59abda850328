-- The training counts and mean incomes of each test person's places.
WITH persons AS (SELECT DISTINCT * REPLACE (CASE WHEN isfinite(income) THEN income END AS income) FROM incomes)
SELECT
    person_id,
    nullif(count(income) FILTER (split = 'train') OVER (PARTITION BY city_id), 0) AS city_count,
    avg(income) FILTER (split = 'train') OVER (PARTITION BY city_id) AS city_mean,
    nullif(count(income) FILTER (split = 'train') OVER (PARTITION BY region_id), 0) AS region_count,
    avg(income) FILTER (split = 'train') OVER (PARTITION BY region_id) AS region_mean,
    nullif(count(income) FILTER (split = 'train') OVER (PARTITION BY country_id), 0) AS country_count,
    avg(income) FILTER (split = 'train') OVER (PARTITION BY country_id) AS country_mean
FROM persons
QUALIFY split = 'test'
