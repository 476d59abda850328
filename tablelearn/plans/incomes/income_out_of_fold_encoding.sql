-- The counts and mean incomes of each training person's places in the other folds.
WITH fitted AS (
    SELECT DISTINCT *, ((person_id % 5 + 5) % 5 + 1)::INT AS fold
    FROM incomes
    WHERE split = 'train' AND isfinite(income)
),
others AS (SELECT * REPLACE (unnest([other FOR other IN [1, 2, 3, 4, 5] IF other <> fold]) AS fold) FROM fitted),
city AS (SELECT city_id AS id, fold, count(*) AS n, avg(income) AS mean FROM others GROUP BY ALL),
region AS (SELECT region_id AS id, fold, count(*) AS n, avg(income) AS mean FROM others GROUP BY ALL),
country AS (SELECT country_id AS id, fold, count(*) AS n, avg(income) AS mean FROM others GROUP BY ALL)
SELECT
    p.person_id, p.fold,
    city.n AS city_count, city.mean AS city_mean,
    region.n AS region_count, region.mean AS region_mean,
    country.n AS country_count, country.mean AS country_mean
FROM fitted p
LEFT JOIN city ON city.id IS NOT DISTINCT FROM p.city_id AND city.fold = p.fold
LEFT JOIN region ON region.id IS NOT DISTINCT FROM p.region_id AND region.fold = p.fold
LEFT JOIN country ON country.id IS NOT DISTINCT FROM p.country_id AND country.fold = p.fold
