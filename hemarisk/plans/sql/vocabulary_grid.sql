-- uses: patients, patient_terms, patient_gene_pairs, fit_vocabulary
-- Every patient with every vocabulary term, and how many of their rows have it.
SELECT p.cohort, p.id, v.kind, v.position, coalesce(n_rows, 0) AS n_rows,
       if(isinf(max_vaf), NULL, coalesce(max_vaf, 0)) AS max_vaf
FROM patients p
CROSS JOIN fit_vocabulary v
LEFT JOIN (
    FROM patient_terms
    UNION ALL BY NAME
    SELECT cohort, id, 'pair' AS kind, gene1 AS term, gene2 AS term2, 1 AS n_rows
    FROM patient_gene_pairs
) t ON t.cohort = p.cohort AND t.id = p.id AND t.kind = v.kind AND t.term = v.term
    AND t.term2 IS NOT DISTINCT FROM v.term2
