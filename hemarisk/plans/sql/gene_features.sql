-- uses: patients, vocabulary_grid
SELECT cohort, id,
       coalesce(list((n_rows > 0)::INT ORDER BY position) FILTER (kind = 'gene'), []) AS gene_has,
       coalesce(list(n_rows ORDER BY position) FILTER (kind = 'gene'), []) AS gene_cnt,
       coalesce(list(max_vaf ORDER BY position) FILTER (kind = 'gene'), []) AS gene_vaf
FROM patients LEFT JOIN vocabulary_grid USING (cohort, id)
GROUP BY ALL
