-- Each lead's non-zero cells, in column order.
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
),
levels AS (
    SELECT feature, level, 3 + row_number() OVER (ORDER BY block, min(lead_id)) AS column_no
    FROM tall
    WHERE split = 'train'
    GROUP BY block, feature, level
),
cells AS (
    SELECT t.lead_id, l.column_no, t.feature, t.level, 1::DOUBLE AS cell
    FROM tall t JOIN levels l ON t.feature = l.feature AND t.level IS NOT DISTINCT FROM l.level
    UNION ALL SELECT lead_id, 1, 'contact', NULL,
        CASE contact WHEN 'general line' THEN 1 WHEN 'other' THEN 2 WHEN 'manager' THEN 3 WHEN 'owner' THEN 4 END
    FROM once
    UNION ALL SELECT lead_id, 2, 'facebook_likes', NULL, facebook_likes FROM once
    UNION ALL SELECT lead_id, 3, 'twitter_followers', NULL, twitter_followers FROM once
)
SELECT lead_id, list((column_no - 1)::INT ORDER BY column_no) AS indices, list(cell ORDER BY column_no) AS cells
FROM cells
WHERE cell IS DISTINCT FROM 0
GROUP BY lead_id
