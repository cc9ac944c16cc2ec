SELECT 'train' AS cohort, * FROM clinical_train
UNION ALL BY NAME
SELECT 'test' AS cohort, * FROM clinical_test
