-- Every person with the places above their city.
WITH persons AS (SELECT DISTINCT * REPLACE (CASE WHEN isfinite(income) THEN income END AS income) FROM incomes)
SELECT
    p.person_id, p.city_id, c.city_name, c.region_id, r.region_name, r.country_id, n.country_name, p.income,
    p.region_id IS NOT DISTINCT FROM c.region_id AND p.country_id IS NOT DISTINCT FROM r.country_id AS agrees
FROM persons p
LEFT JOIN geo_cities c ON c.city_id = p.city_id
LEFT JOIN geo_regions r ON r.region_id = c.region_id
LEFT JOIN geo_countries n ON n.country_id = r.country_id
