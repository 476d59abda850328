-- The last sixth of the titles by id.
SELECT title_id, row_number() OVER (ORDER BY title_id) AS row_no, job_title, job_category
FROM job_titles
QUALIFY row_no > 5 * count(*) OVER () // 6
