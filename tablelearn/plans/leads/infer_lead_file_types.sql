-- The narrowest type that fits all values of each column in each file.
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
cells AS (
    SELECT
        h.file_id,
        r.line_no,
        generate_subscripts(h.texts, 1)::INT AS column_no,
        unnest(h.texts) AS column_name,
        unnest(r.f) AS v
    FROM (SELECT * FROM cut WHERE line_no = 1) h
    LEFT JOIN cut r ON r.file_id = h.file_id AND r.line_no > 1 AND len(r.f) = len(h.f)
)
SELECT
    file_id,
    column_no,
    column_name,
    count(v) AS filled,
    count(line_no) - count(v) AS missing,
    CASE
        WHEN count(v) = 0 THEN NULL
        WHEN bool_and(v IN ('TRUE', 'FALSE')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]+')) AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY file_id, column_no, column_name
