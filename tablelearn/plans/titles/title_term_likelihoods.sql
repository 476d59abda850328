-- The prior of each category and the likelihood of each term in it.
WITH titles AS (
    SELECT
        title_id,
        nullif(nullif(job_category, ''), 'NA') AS label,
        regexp_extract_all(lower(job_title), '[\pL\pN_]{2,}') AS terms
    FROM job_titles
),
present AS (SELECT DISTINCT * EXCLUDE (terms), unnest(terms) AS term FROM titles),
categories AS (
    SELECT label AS category, count(*) AS size, count(*) / sum(count(*)) OVER () AS prior
    FROM titles
    WHERE label IS NOT NULL
    GROUP BY label
),
counts AS (
    SELECT category, term, size, prior, count(*) FILTER (label = category) AS containing
    FROM categories, present
    GROUP BY ALL
)
SELECT
    category, term, size AS category_titles, containing AS term_titles, prior,
    (containing + 1) / (size + 2) AS likelihood
FROM counts
