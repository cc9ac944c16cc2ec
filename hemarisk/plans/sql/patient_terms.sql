-- uses: mutations, patient_tokens
SELECT cohort, id, kind, term, count(*) AS n_rows, max(vaf) FILTER (NOT isnan(vaf)) AS max_vaf
FROM (
    SELECT cohort, id, vaf, gene, effect,
           coalesce(
               regexp_replace(chr, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'),
               'nan'
           ) AS chromosome
    FROM mutations
) UNPIVOT (term FOR kind IN (gene, effect, chromosome))
GROUP BY ALL
UNION ALL
SELECT cohort, id, 'token', token, 1, NULL FROM patient_tokens
