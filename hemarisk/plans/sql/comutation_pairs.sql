-- uses: patient_gene_pairs, gene_vocabulary
SELECT gene1, gene2, count(*) AS support, row_number() OVER (ORDER BY gene1, gene2)::INT AS position
FROM patient_gene_pairs
WHERE cohort = 'train'
  AND gene1 IN (SELECT gene FROM gene_vocabulary WHERE is_top)
  AND gene2 IN (SELECT gene FROM gene_vocabulary WHERE is_top)
GROUP BY gene1, gene2
HAVING count(*) >= 8
