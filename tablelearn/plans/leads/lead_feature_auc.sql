-- The ROC area of single features, from the sum of the mid-ranks of the sales.
WITH labelled AS (SELECT DISTINCT * FROM leads WHERE sale IS NOT NULL),
scores AS (
    SELECT 'facebook_likes' AS score_name, split, sale, facebook_likes AS score FROM labelled
    UNION ALL SELECT 'twitter_followers', split, sale, twitter_followers FROM labelled
    UNION ALL SELECT 'contact', split, sale,
        CASE contact WHEN 'general line' THEN 1 WHEN 'other' THEN 2 WHEN 'manager' THEN 3 WHEN 'owner' THEN 4 END
    FROM labelled
),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY score_name, split ORDER BY score NULLS FIRST)
            + (count(*) OVER (PARTITION BY score_name, split, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT
    score_name,
    split,
    count(*) FILTER (sale) AS positives,
    count(*) FILTER (NOT sale) AS negatives,
    (sum(mid_rank) FILTER (sale) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY score_name, split
