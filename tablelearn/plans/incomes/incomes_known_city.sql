-- The test persons whose city occurs in training.
WITH persons AS (SELECT DISTINCT * REPLACE (CASE WHEN isfinite(income) THEN income END AS income) FROM incomes)
SELECT person_id, country_id, region_id, city_id, income
FROM persons
QUALIFY split = 'test' AND bool_or(split = 'train') OVER (PARTITION BY city_id)
