-- uses: clean_outcomes, fit_vocabulary, feature_missing_share
SELECT (SELECT count(*) FROM clinical_train) AS clinical_train_rows,
       (SELECT count(*) FROM clinical_test) AS clinical_test_rows,
       (SELECT count(*) FROM molecular_train) AS molecular_train_rows,
       (SELECT count(*) FROM molecular_test) AS molecular_test_rows,
       (SELECT count(*) FROM clean_outcomes) AS outcome_rows,
       count(*) FILTER (kind = 'gene') AS n_genes,
       count(*) FILTER (kind = 'effect') AS n_effects,
       count(*) FILTER (kind = 'token') AS n_tokens,
       count(*) FILTER (kind = 'pair') AS n_pairs,
       count(*) FILTER (kind = 'chromosome') AS n_chromosomes,
       (SELECT count(*) FROM feature_missing_share) AS n_features,
       (SELECT avg(missing_share) FROM feature_missing_share) AS train_missing_share
FROM fit_vocabulary
