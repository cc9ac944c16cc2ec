WITH pieces AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM pieces
), marked AS (
    SELECT *, bare != '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5 AS removed FROM lines
), cleaned AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') AS text
    FROM marked GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
