-- uses: patient_gene_pairs, gene_vocabulary
SELECT a.gene AS gene1, b.gene AS gene2, a.support AS support1, b.support AS support2,
       count(p.id) AS support,
       count(p.id) * (SELECT count(DISTINCT id) FROM molecular_train) / (a.support * b.support) AS lift
FROM gene_vocabulary a
JOIN gene_vocabulary b ON a.gene < b.gene
LEFT JOIN patient_gene_pairs p ON p.cohort = 'train' AND p.gene1 = a.gene AND p.gene2 = b.gene
GROUP BY a.gene, b.gene, a.support, b.support
