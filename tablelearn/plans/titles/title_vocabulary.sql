-- All terms in alphabetical order.
WITH tokens AS (
    SELECT title_id, unnest(regexp_extract_all(lower(job_title), '[\pL\pN_]{2,}')) AS term FROM job_titles
)
SELECT
    term, row_number() OVER (ORDER BY term) AS term_index, count(DISTINCT title_id) AS titles, count(*) AS occurrences
FROM tokens
GROUP BY term
