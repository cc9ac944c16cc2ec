-- uses: fit_side_by_center as population, held_out_blasts as scored, pairwise_concordance
SELECT grp AS center, n_patients, n_deaths, method, cindex FROM pairwise_concordance
