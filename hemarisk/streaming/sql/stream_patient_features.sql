-- uses: train_test_features
SELECT id, position, feature, value FROM train_test_features WHERE cohort = 'test'
