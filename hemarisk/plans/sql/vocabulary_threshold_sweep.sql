-- uses: patient_terms, term_support
SELECT s.kind, min_support, count(DISTINCT term) AS n_terms, count(DISTINCT id) AS n_patients
FROM patient_terms
JOIN term_support s USING (kind, term)
JOIN (SELECT DISTINCT kind, support AS min_support FROM term_support) steps
    ON steps.kind = s.kind AND support >= min_support
WHERE cohort = 'train'
GROUP BY ALL
