-- uses: patients, mutation_summary, clean_outcomes
SELECT cohort, center,
       count(*) AS n_patients,
       count(os_status) AS n_labelled,
       count(*) FILTER (os_status) AS n_deaths,
       sum(n_mutations)::BIGINT AS n_mutations,
       avg((cytogenetics IS NULL)::INT) AS karyotype_missing_share,
       1 - avg(len([x FOR x IN [bm_blast, wbc, anc, monocytes, hb, plt] IF isfinite(x)])) / 6
           AS lab_missing_share
FROM patients p
JOIN mutation_summary USING (cohort, id)
LEFT JOIN (SELECT 'train' AS cohort, * FROM clean_outcomes) USING (cohort, id)
GROUP BY ALL
