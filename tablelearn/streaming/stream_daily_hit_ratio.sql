-- The calls and sales of each calling day.
SELECT
    called_at::DATE AS call_date,
    count(*) AS calls,
    count(sale) AS labelled,
    count(*) FILTER (sale) AS sold,
    avg(sale::INT) AS hit_ratio
FROM (SELECT DISTINCT * FROM lead_calls WHERE called_at IS NOT NULL)
GROUP BY call_date
