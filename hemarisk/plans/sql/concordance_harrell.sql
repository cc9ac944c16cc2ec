-- uses: all_labelled as population, marker_risks as scored, pairwise_concordance
SELECT name AS marker, n_patients, n_comparable, n_concordant, n_tied, harrell AS cindex
FROM pairwise_concordance
