-- uses: patient_terms
SELECT kind, term, count(*) AS support, support >= if(kind = 'token', 8, 5) AS kept
FROM patient_terms
WHERE cohort = 'train'
GROUP BY kind, term
