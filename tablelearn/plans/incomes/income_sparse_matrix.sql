-- Each person's three columns in the indicator matrix.
WITH persons AS (SELECT DISTINCT * REPLACE (CASE WHEN isfinite(income) THEN income END AS income) FROM incomes),
cells AS (
    SELECT
        person_id,
        unnest([1, 2, 3]) AS block_no,
        unnest(['Country', 'Region', 'City']) AS block,
        unnest([country_id, region_id, city_id]) AS id
    FROM persons
),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY block_no, id NULLS FIRST) AS column_no FROM cells)
SELECT
    person_id, block, column_no, block || coalesce(id::VARCHAR, 'NA') AS feature_name, max(column_no) OVER () AS width
FROM numbered
