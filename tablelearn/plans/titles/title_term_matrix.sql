-- How often each term occurs in each title.
WITH tokens AS (
    SELECT title_id, unnest(regexp_extract_all(lower(job_title), '[\pL\pN_]{2,}')) AS term FROM job_titles
)
SELECT title_id, term, dense_rank() OVER (ORDER BY term) AS term_index, count(*) AS term_count
FROM tokens
GROUP BY title_id, term
