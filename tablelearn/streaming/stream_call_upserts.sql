-- Each lead's last call and number of calls.
SELECT lead_id, call_id AS last_call_id, contact, sale, count(*) OVER (PARTITION BY lead_id) AS calls
FROM (SELECT DISTINCT * FROM lead_calls WHERE lead_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY called_at DESC NULLS LAST, call_id DESC) = 1
