-- How many leads of each split have each category level.
WITH once AS (SELECT DISTINCT * FROM leads),
tall AS (
    SELECT 'type_of_business' AS feature, type_of_business AS level, split FROM once
    UNION ALL SELECT 'contact', contact, split FROM once
    UNION ALL SELECT 'area_code', phone_number[:3], split FROM once
)
SELECT
    feature,
    level,
    count(*) FILTER (split = 'train') AS train_leads,
    count(*) FILTER (split = 'test') AS test_leads,
    CASE WHEN count(DISTINCT split) = 2 THEN 'both' ELSE min(split) || '_only' END AS found_in
FROM tall
GROUP BY feature, level
