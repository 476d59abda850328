-- Every lead, with the contact and sale of its last call if it had one.
WITH last_call AS (
    SELECT * FROM lead_calls
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY called_at DESC NULLS LAST, call_id DESC) = 1
)
SELECT
    l.lead_id,
    l.company_name,
    CASE WHEN c.call_id IS NULL THEN l.contact ELSE c.contact END AS contact,
    CASE WHEN c.call_id IS NULL THEN l.sale ELSE c.sale END AS sale,
    c.call_id AS last_call_id
FROM (SELECT DISTINCT * FROM leads) l
LEFT JOIN last_call c ON c.lead_id = l.lead_id
