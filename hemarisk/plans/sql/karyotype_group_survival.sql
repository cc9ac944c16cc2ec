-- uses: karyotype_groups as population, life_tables
SELECT grp AS karyotype_group, max(n_at_risk) AS n_patients, sum(n_deaths)::BIGINT AS n_deaths,
       min(os_years) FILTER (survival <= 5e-1 + 1e-9) AS median_years,
       coalesce(arg_max(survival, os_years) FILTER (os_years <= 7), 1) AS survival_7y
FROM life_tables
GROUP BY grp
