-- Five columns of the delivered lines that are sound in those.
WITH stripped AS (SELECT file_id, line_no, regexp_replace(line_text, '\r$', '') AS line FROM lead_lines),
cut AS (
    SELECT
        file_id,
        line_no,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS texts,
        [nullif(nullif(text, ''), 'NA') FOR text IN texts] AS f
    FROM stripped
    WHERE line <> ''
)
SELECT
    try_cast(f[1] AS BIGINT) AS lead_id,
    f[2] AS company_name,
    f[7] AS phone_number,
    f[8] AS contact,
    f[9] = 'TRUE' AS sale
FROM cut
WHERE line_no > 1
    AND len(f) = 9
    AND regexp_full_match(f[1], '-?[0-9]+') AND lead_id IS NOT NULL
    AND (f[9] IS NULL OR f[9] IN ('TRUE', 'FALSE'))
