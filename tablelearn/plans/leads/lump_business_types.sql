-- Business types pooled by their training counts, under both rules.
SELECT
    lead_id,
    split,
    type_of_business,
    count(*) FILTER (split = 'train') OVER (PARTITION BY type_of_business) AS train_samples,
    CASE WHEN type_of_business IS NULL THEN 'NA_Val' WHEN train_samples < 2 THEN 'Other_Val' ELSE type_of_business END
        AS category,
    CASE train_samples WHEN 0 THEN NULL WHEN 1 THEN 'other' ELSE coalesce(type_of_business, 'NA_Val') END
        AS category_strict
FROM (SELECT DISTINCT * FROM leads)
