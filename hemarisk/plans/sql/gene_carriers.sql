-- uses: labelled_cohort, gene_vocabulary
SELECT DISTINCT gene AS grp, id, os_years, os_status
FROM molecular_train JOIN gene_vocabulary USING (gene) JOIN labelled_cohort USING (id)
