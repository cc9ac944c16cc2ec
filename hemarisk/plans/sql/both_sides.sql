-- uses: labelled_cohort, holdout_split
SELECT 0 AS grp, * FROM labelled_cohort JOIN holdout_split USING (id)
