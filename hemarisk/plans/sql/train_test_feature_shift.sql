-- uses: feature_layout, feature_values
SELECT position, feature, avg(train) AS train_mean, avg(test) AS test_mean,
       stddev_pop(train) AS train_sd,
       (test_mean - train_mean) / if(min(train) < max(train), train_sd, 1) AS shift
FROM feature_layout LEFT JOIN (
    SELECT position, if(cohort = 'train', value, NULL) AS train, if(cohort = 'test', value, NULL) AS test
    FROM feature_values
) USING (position)
GROUP BY position, feature
