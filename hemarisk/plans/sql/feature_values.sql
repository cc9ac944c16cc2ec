-- uses: feature_blocks, lab_values, karyotype_summary, mutation_summary, vocabulary_grid
-- Every feature of every patient, zeros included.
SELECT cohort, id, position, feature, value
FROM (
    FROM lab_values
    UNION ALL
    FROM (
        SELECT cohort, id, COLUMNS(* EXCLUDE (cohort, id))::DOUBLE
        FROM (FROM karyotype_summary JOIN mutation_summary USING (cohort, id))
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (cohort, id))))
)
JOIN (FROM feature_blocks WHERE kind IS NULL) USING (feature)
UNION ALL
SELECT cohort, id, b.position, feature,
       CASE feature[:4] WHEN 'has_' THEN sign(n_rows) WHEN 'vaf_' THEN max_vaf ELSE n_rows END
FROM vocabulary_grid g JOIN feature_blocks b ON g.kind = b.kind AND g.position = b.place
