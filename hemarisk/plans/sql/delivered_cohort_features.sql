-- uses: training_and_delivered_patients as patients, training_and_delivered_mutations as mutations, train_test_features
SELECT id, position, feature, value FROM train_test_features WHERE cohort = 'delivered'
