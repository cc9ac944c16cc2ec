-- uses: patients, vocabulary_grid
SELECT cohort, id, coalesce(list(n_rows::INT ORDER BY position) FILTER (kind = 'pair'), []) AS flags
FROM patients LEFT JOIN vocabulary_grid USING (cohort, id)
GROUP BY ALL
