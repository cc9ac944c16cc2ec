-- The header and every non-empty line of the delivered files, with its cells by header name.
WITH files AS (
    SELECT kind, delivery_id, sent_at,
           regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', ''), '\r?\n')
               AS lines
    FROM (SELECT 'clinical' AS kind, * FROM clinical_files
          UNION ALL SELECT 'molecular', * FROM molecular_files)
), lines AS (
    SELECT kind, delivery_id, sent_at, line_no::INT AS line_no,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
           [if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS cells
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM files)
    WHERE line_no = 1 OR line <> ''
)
SELECT kind, delivery_id, l.sent_at, l.line_no, h.cells AS header,
       [if(x IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, x)
        FOR x IN l.cells] AS texts,
       [if(regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
           AND isfinite(try_cast(x AS DOUBLE)), try_cast(x AS DOUBLE), NULL)
        FOR x IN l.cells] AS decimals,
       [if(regexp_full_match(x, ' *[+-]?[0-9]+ *'), try_cast(x AS BIGINT), NULL)
        FOR x IN l.cells] AS integers,
       h.well_quoted AND list_has_all(h.cells, if(
           kind = 'clinical',
           ['ID', 'BM_BLAST', 'WBC', 'ANC', 'MONOCYTES', 'HB', 'PLT', 'CYTOGENETICS'],
           ['ID', 'GENE']
       )) AS usable,
       l.line_no > 1 AND usable AND l.well_quoted AND len(l.cells) <= len(h.cells)
           AND texts[list_position(h.cells, 'ID')] IS NOT NULL AS accepted
FROM lines l JOIN (FROM lines WHERE line_no = 1) h USING (kind, delivery_id)
