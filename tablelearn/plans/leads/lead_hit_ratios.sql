-- The training hit ratio, overall and per category level.
WITH train AS (SELECT DISTINCT * FROM leads WHERE split = 'train'),
tall AS (
    SELECT 'all' AS feature, NULL::VARCHAR AS level, sale FROM train
    UNION ALL SELECT 'type_of_business', type_of_business, sale FROM train
    UNION ALL SELECT 'contact', contact, sale FROM train
    UNION ALL SELECT 'area_code', phone_number[:3], sale FROM train
)
SELECT
    feature,
    level,
    count(*) AS samples,
    count(sale) AS labelled,
    count(*) FILTER (sale) AS sold,
    avg(sale::INT) AS hit_ratio
FROM tall
GROUP BY feature, level
