-- The verdict on every delivered line, with its typed fields if it is sound.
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
),
checked AS (
    SELECT *,
        CASE
            WHEN len(f) IS DISTINCT FROM 9 THEN 'bad_shape'
            WHEN regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
                AND (f[4] IS NULL OR regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS INT) IS NOT NULL)
                AND (f[5] IS NULL OR regexp_full_match(f[5], '-?[0-9]+') AND try_cast(f[5] AS INT) IS NOT NULL)
                AND (f[9] IS NULL OR f[9] IN ('TRUE', 'FALSE')) THEN 'ok'
            ELSE 'bad_value'
        END AS status,
        CASE WHEN status = 'ok' THEN f END AS sound
    FROM cut
    WHERE line_no > 1
)
SELECT
    file_id,
    line_no,
    status,
    sound[1]::BIGINT AS lead_id,
    sound[2] AS company_name,
    sound[3] AS type_of_business,
    sound[4]::INT AS facebook_likes,
    sound[5]::INT AS twitter_followers,
    sound[6] AS website,
    sound[7] AS phone_number,
    sound[8] AS contact,
    sound[9] = 'TRUE' AS sale
FROM checked
