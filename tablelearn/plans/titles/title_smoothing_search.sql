-- The fold accuracies of naive Bayes under both smoothing values.
WITH titles AS (
    SELECT
        title_id,
        ((title_id % 5 + 5) % 5 + 1)::INT AS fold,
        nullif(nullif(job_category, ''), 'NA') AS label,
        regexp_extract_all(lower(job_title), '[\pL\pN_]{2,}') AS terms
    FROM job_titles
),
present AS (SELECT DISTINCT * EXCLUDE (terms), unnest(terms) AS term FROM titles),
categories AS (
    SELECT left_out, label AS category, count(*) AS size
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS left_out FROM titles)
    WHERE label IS NOT NULL AND fold <> left_out
    GROUP BY ALL
),
counts AS (
    SELECT left_out, category, size, term, count(*) FILTER (label = category AND fold <> left_out) AS containing
    FROM categories, present
    GROUP BY ALL
),
logs AS (
    SELECT *,
        ln((containing + alpha) / (size + 2 * alpha)) AS if_present,
        ln((size - containing + alpha) / (size + 2 * alpha)) AS if_absent
    FROM (SELECT *, unnest([1e-9, 1]::DOUBLE[]) AS alpha FROM counts)
),
parts AS (
    SELECT alpha, title_id, category, part
    FROM titles JOIN (
        SELECT alpha, left_out, category, ln(size) + fsum(if_absent) AS part
        FROM logs
        GROUP BY alpha, left_out, category, size
    ) ON left_out = fold
    UNION ALL SELECT alpha, title_id, category, if_present - if_absent
    FROM present p JOIN logs l ON l.term = p.term AND left_out = fold
),
guesses AS (
    SELECT alpha, title_id, first(category ORDER BY round(score, 10) DESC, category) AS predicted
    FROM (SELECT alpha, title_id, category, fsum(part) AS score FROM parts GROUP BY ALL)
    GROUP BY ALL
),
scored AS (
    SELECT
        alpha,
        fold,
        count(*) AS titles,
        count(*) FILTER (predicted = label) AS correct,
        avg(correct / count(*)) OVER (PARTITION BY alpha) AS score
    FROM titles JOIN guesses USING (title_id)
    WHERE label IS NOT NULL
    GROUP BY alpha, fold
)
SELECT *, alpha = (SELECT min(alpha) FROM scored WHERE score >= (SELECT max(score) FROM scored) - 1e-12) AS is_best
FROM scored
