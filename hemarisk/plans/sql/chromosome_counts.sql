-- uses: patients, vocabulary_grid
SELECT cohort, id,
       coalesce(list(n_rows ORDER BY position) FILTER (kind = 'chromosome'), []) AS counts
FROM patients LEFT JOIN vocabulary_grid USING (cohort, id)
GROUP BY ALL
