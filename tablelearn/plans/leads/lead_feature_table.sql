-- The derived features of every lead.
SELECT DISTINCT
    lead_id,
    split,
    phone_number[:3] AS area_code,
    CASE contact WHEN 'general line' THEN 1 WHEN 'other' THEN 2 WHEN 'manager' THEN 3 WHEN 'owner' THEN 4 END
        AS contact_code,
    CASE
        WHEN website IS NULL THEN 'none'
        WHEN contains(website[2:], 'org') THEN 'org'
        WHEN contains(website[2:], 'net') THEN 'net'
        WHEN contains(website[2:], 'com') THEN 'com'
        ELSE 'other'
    END AS website_kind,
    CASE
        WHEN website IS NULL THEN 'none'
        WHEN contains(website, 'net') THEN 'net'
        WHEN contains(website, 'org') THEN 'org'
        WHEN contains(website, 'com') THEN 'com'
        ELSE 'other'
    END AS website_kind_loose,
    coalesce(type_of_business, 'NA_Val') AS business_type,
    coalesce(facebook_likes, -1) AS likes,
    coalesce(twitter_followers, -1) AS followers,
    sale::INT AS target
FROM leads
