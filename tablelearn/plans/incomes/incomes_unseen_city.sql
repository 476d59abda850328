-- The persons whose city never occurs in training.
WITH persons AS (SELECT DISTINCT * REPLACE (CASE WHEN isfinite(income) THEN income END AS income) FROM incomes)
SELECT
    person_id, country_id, region_id, city_id, income,
    bool_or(split = 'train') OVER (PARTITION BY region_id) AS region_seen,
    bool_or(split = 'train') OVER (PARTITION BY country_id) AS country_seen
FROM persons
QUALIFY NOT bool_or(split = 'train') OVER (PARTITION BY city_id)
