-- uses: patient_terms
SELECT cohort, id, a.term AS gene1, b.term AS gene2
FROM patient_terms a JOIN patient_terms b USING (cohort, id, kind)
WHERE kind = 'gene' AND a.term < b.term
