-- uses: patients, mutations, patient_tokens
SELECT cohort, id, gene,
       count(DISTINCT (start_pos, end_pos, ref_allele, alt_allele)) AS n_variants,
       coalesce(bool_or(
           token IN ('mono_' || name, 'loss_' || name, 'del_' || name)
           OR starts_with(token, 'del_' || name || 'p')
           OR starts_with(token, 'del_' || name || 'q')
       ), false) AS chromosome_lost,
       n_variants >= 2 OR chromosome_lost AS multi_hit
FROM (
    SELECT *, regexp_replace(
        lower(chr), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g'
    ) AS name
    FROM mutations
    WHERE gene IS NOT NULL
)
JOIN patients USING (cohort, id)
LEFT JOIN patient_tokens USING (cohort, id)
GROUP BY cohort, id, gene
