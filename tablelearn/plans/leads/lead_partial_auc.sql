-- Rates and partial ROC area over the best test leads, with each lead taken by a fraction.
WITH labelled AS (SELECT DISTINCT * FROM leads WHERE sale IS NOT NULL),
scores AS (
    SELECT 'facebook_likes' AS score_name, split, sale, facebook_likes AS score FROM labelled
    UNION ALL SELECT 'twitter_followers', split, sale, twitter_followers FROM labelled
    UNION ALL SELECT 'contact', split, sale,
        CASE contact WHEN 'general line' THEN 1 WHEN 'other' THEN 2 WHEN 'manager' THEN 3 WHEN 'owner' THEN 4 END
    FROM labelled
),
placed AS (
    SELECT *,
        rank() OVER downwards - 1 AS above,
        count(*) OVER tie AS tied,
        sum(sale::INT) OVER tie AS tied_sales,
        sum(sale::INT) OVER downwards AS sales_reached,
        count(*) OVER (PARTITION BY score_name) AS n
    FROM scores
    WHERE split = 'test'
    WINDOW downwards AS (PARTITION BY score_name ORDER BY score DESC NULLS LAST),
        tie AS (PARTITION BY score_name, score)
),
cut AS (
    SELECT *, least(1, greatest(0, (n * top_percent / 100 - above) / tied)) AS taken
    FROM (SELECT *, unnest([10, 20]) AS top_percent FROM placed)
)
SELECT
    score_name,
    top_percent,
    avg(taken) FILTER (sale) AS tpr,
    avg(taken) FILTER (NOT sale) AS fpr,
    sum(taken * sale::INT) / sum(taken) AS hit_ratio,
    avg(taken * (sales_reached - tied_sales + taken * tied_sales / 2)) FILTER (NOT sale)
        / nullif(sum(sale::INT), 0) AS partial_auc
FROM cut
GROUP BY score_name, top_percent
