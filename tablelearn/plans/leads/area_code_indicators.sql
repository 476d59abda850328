-- One indicator per training area code.
WITH once AS (
    SELECT DISTINCT lead_id, split, phone_number[:3] AS code FROM leads
),
listed AS (
    SELECT *, (SELECT list_sort(list(DISTINCT code)) FROM once WHERE split = 'train' AND code IS NOT NULL) AS levels
    FROM once
)
SELECT
    lead_id,
    split,
    [(known IS NOT DISTINCT FROM code)::INT FOR known IN coalesce(levels, [])] AS indicators,
    CASE WHEN list_contains(levels, code) THEN 'AC_' || code END AS hot_column
FROM listed
