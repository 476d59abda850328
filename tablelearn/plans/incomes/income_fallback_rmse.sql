-- The test RMSE of each level's mean, falling back upwards.
WITH persons AS (SELECT DISTINCT * REPLACE (CASE WHEN isfinite(income) THEN income END AS income) FROM incomes),
test AS (
    SELECT *,
        avg(income) FILTER (split = 'train') OVER (PARTITION BY city_id) AS city_mean,
        avg(income) FILTER (split = 'train') OVER (PARTITION BY region_id) AS region_mean,
        avg(income) FILTER (split = 'train') OVER (PARTITION BY country_id) AS country_mean,
        avg(income) FILTER (split = 'train') OVER () AS overall_mean
    FROM persons
    QUALIFY split = 'test'
),
guesses AS (
    SELECT *,
        unnest(['city', 'region', 'country', 'overall']) AS predictor,
        unnest([
            coalesce(city_mean, region_mean, country_mean, overall_mean),
            coalesce(region_mean, country_mean, overall_mean),
            coalesce(country_mean, overall_mean),
            overall_mean
        ]) AS predicted
    FROM test
),
reported AS (
    SELECT predictor, unnest(['test', 'test_simple']) AS test_set
    FROM (SELECT unnest(['city', 'region', 'country', 'overall']) AS predictor)
)
SELECT r.predictor, r.test_set, count(income) AS persons, sqrt(avg((predicted - income) ** 2)) AS rmse
FROM reported r
LEFT JOIN guesses g ON g.predictor = r.predictor AND (r.test_set = 'test' OR g.city_mean IS NOT NULL)
GROUP BY r.predictor, r.test_set
