-- The training levels, numbered as first seen and in sorted order.
WITH once AS (SELECT DISTINCT * FROM leads),
tall AS (
    SELECT lead_id, split, 1 AS block, 'type_of_business' AS feature, type_of_business AS level FROM once
    UNION ALL SELECT lead_id, split, 2, 'area_code', phone_number[:3] FROM once
    UNION ALL SELECT lead_id, split, 3, 'website_kind',
        CASE
            WHEN website IS NULL THEN 'none'
            WHEN contains(website[2:], 'org') THEN 'org'
            WHEN contains(website[2:], 'net') THEN 'net'
            WHEN contains(website[2:], 'com') THEN 'com'
            ELSE 'other'
        END
    FROM once
)
SELECT
    feature,
    level,
    count(*) AS samples,
    row_number() OVER (PARTITION BY feature ORDER BY min(lead_id)) AS first_seen_index,
    row_number() OVER (PARTITION BY feature ORDER BY level NULLS FIRST) AS sorted_index
FROM tall
WHERE split = 'train'
GROUP BY feature, level
