-- uses: gene_carriers as population, life_tables
SELECT grp AS gene, os_years, n_at_risk, n_deaths, n_censored, survival, cumulative_hazard
FROM life_tables
