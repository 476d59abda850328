-- Three boosted trees of depth three on the other folds' counts and means, by trying every threshold at every node.
WITH RECURSIVE fitted AS (
    SELECT DISTINCT *, ((person_id % 5 + 5) % 5 + 1)::INT AS fold
    FROM incomes
    WHERE split = 'train' AND isfinite(income)
),
others AS (SELECT * REPLACE (unnest([other FOR other IN [1, 2, 3, 4, 5] IF other <> fold]) AS fold) FROM fitted),
city AS (SELECT city_id AS id, fold, count(*) AS n, avg(income) AS mean FROM others GROUP BY ALL),
region AS (SELECT region_id AS id, fold, count(*) AS n, avg(income) AS mean FROM others GROUP BY ALL),
country AS (SELECT country_id AS id, fold, count(*) AS n, avg(income) AS mean FROM others GROUP BY ALL),
persons AS (
    SELECT p.income, [city.n, city.mean, region.n, region.mean, country.n, country.mean] AS inputs
    FROM fitted p
    LEFT JOIN city ON city.id IS NOT DISTINCT FROM p.city_id AND city.fold = p.fold
    LEFT JOIN region ON region.id IS NOT DISTINCT FROM p.region_id AND region.fold = p.fold
    LEFT JOIN country ON country.id IS NOT DISTINCT FROM p.country_id AND country.fold = p.fold
),
-- A tree takes four steps. In each, every person stands at a node, beside what that node decides.
walk(step, inputs, residual, node_no, feature_no, threshold, missing_left, gain, cover, leaf_value) AS (
    SELECT
        -1, inputs, income - avg(income) OVER (), 0,
        NULL::BIGINT, NULL::DOUBLE, NULL::BOOLEAN, NULL::DOUBLE, 0::BIGINT, 0::DOUBLE
    FROM persons
    UNION ALL (
        WITH moved AS (
            SELECT
                walk.step + 1 AS step, inputs,
                residual - if((walk.step + 1) % 4 = 0, leaf_value, 0) AS residual,
                CASE
                    WHEN (walk.step + 1) % 4 = 0 THEN 0
                    WHEN feature_no IS NULL THEN node_no
                    ELSE 2 * node_no + 2 - coalesce(inputs[feature_no] <= threshold, missing_left)::INT
                END AS node_no
            FROM walk
            WHERE walk.step < 11
        ),
        nodes AS (SELECT node_no, count(*) AS n, sum(residual) AS s FROM moved GROUP BY ALL),
        cells AS (
            SELECT node_no, feature_no, inputs[feature_no] AS x, count(*) AS n, sum(residual) AS s
            FROM moved, range(1, 7) features(feature_no)
            WHERE step % 4 < 3
            GROUP BY ALL
        ),
        cuts AS (
            SELECT
                node_no, feature_no, x, with_missing, lead(x) OVER upwards AS next_x,
                sum(n) OVER upwards AS left_n, sum(s) OVER upwards AS left_s,
                bool_or(x IS NULL) OVER (PARTITION BY node_no, feature_no) AS has_missing
            FROM cells, (VALUES (false), (true)) sides(with_missing)
            WHERE with_missing OR x IS NOT NULL
            WINDOW upwards AS (PARTITION BY node_no, feature_no, with_missing ORDER BY x NULLS FIRST)
        ),
        tied AS (
            SELECT
                node_no, feature_no, left_n,
                coalesce(x / 2 + next_x / 2, 1.7976931348623157e308) AS threshold,
                if(has_missing, with_missing, 2 * left_n > n) AS missing_left,
                left_s ** 2 / (left_n + 1) + (s - left_s) ** 2 / (n - left_n + 1) - s ** 2 / (n + 1) AS gain
            FROM cuts JOIN nodes USING (node_no)
            WHERE x IS NOT NULL AND left_n < n AND coalesce(next_x - x >= 1e-6, true)
            QUALIFY gain > 0 AND gain >= max(gain) OVER (PARTITION BY node_no) * (1 - 1e-9)
        ),
        best AS (SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY node_no ORDER BY feature_no, left_n) = 1)
        SELECT step, inputs, residual, node_no, feature_no, threshold, missing_left, gain, n, 0.2 * s / (n + 1)
        FROM moved JOIN nodes USING (node_no) LEFT JOIN best USING (node_no)
    )
)
SELECT DISTINCT ON (tree_no, node_no)
    step // 4 AS tree_no, node_no,
    ['city_count', 'city_mean', 'region_count', 'region_mean', 'country_count', 'country_mean'][feature_no] AS feature,
    threshold, missing_left, gain, cover, if(feature_no IS NULL, leaf_value, NULL) AS leaf_value
FROM walk
WHERE step >= 0
