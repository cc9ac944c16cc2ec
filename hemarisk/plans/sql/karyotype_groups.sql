-- uses: karyotype_summary, clean_outcomes
SELECT CASE 1
           WHEN cyto_missing THEN 'missing'
           WHEN cyto_complex THEN 'complex'
           WHEN cyto_normal THEN 'normal'
           ELSE 'other'
       END AS grp,
       os_years, os_status
FROM karyotype_summary JOIN clean_outcomes USING (id)
WHERE cohort = 'train'
