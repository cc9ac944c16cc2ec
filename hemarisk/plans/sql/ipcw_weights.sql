-- uses: fit_side as population, both_sides as scored, censoring_weights
SELECT id, side, os_years, os_status, uncensored_prob, weight FROM censoring_weights
