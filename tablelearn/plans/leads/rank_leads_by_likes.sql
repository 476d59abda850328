-- Consecutive ranks by likes.
SELECT lead_id, facebook_likes, row_number() OVER (ORDER BY facebook_likes DESC NULLS LAST, lead_id) AS likes_rank
FROM (SELECT DISTINCT * FROM leads)
