-- uses: labelled_cohort
SELECT 0 AS grp, * FROM labelled_cohort
