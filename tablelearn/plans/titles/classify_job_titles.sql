-- Naive Bayes posteriors, from one factor for every title and vocabulary term.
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
),
scores AS (
    SELECT alpha, t.title_id, category,
        ln(prior) + fsum(ln(
            (CASE WHEN list_contains(t.terms, term) THEN containing ELSE size - containing END + alpha)
                / (size + 2 * alpha)
        )) AS score
    FROM titles t, (SELECT *, unnest([1e-9, 1]::DOUBLE[]) AS alpha FROM counts)
    WHERE t.label IS NULL
    GROUP BY alpha, t.title_id, category, prior
),
odds AS (SELECT *, exp(score - max(score) OVER (PARTITION BY alpha, title_id)) AS weight FROM scores)
SELECT
    alpha, title_id, category,
    weight / sum(weight) OVER (PARTITION BY alpha, title_id) AS probability,
    row_number() OVER (PARTITION BY alpha, title_id ORDER BY round(weight, 10) DESC, category) = 1 AS is_predicted
FROM odds
