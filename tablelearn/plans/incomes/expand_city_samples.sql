-- One numbered row per planned interview.
SELECT city_id, sample_no::INT AS sample_no, region_id, row_number() OVER (ORDER BY city_id, sample_no) AS sample_id
FROM (SELECT city_id, region_id, unnest(generate_series(1, planned_samples)) AS sample_no FROM geo_cities)
