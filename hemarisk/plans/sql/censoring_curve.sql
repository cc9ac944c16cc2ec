-- uses: all_labelled as population, life_tables
SELECT os_years, n_at_risk, n_deaths, n_censored, uncensored_prob FROM life_tables
