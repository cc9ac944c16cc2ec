-- uses: all_labelled as population, marker_risks as scored, pairwise_concordance
SELECT name AS marker, n_patients, method, cindex FROM pairwise_concordance
