SELECT 'train' AS cohort, * FROM molecular_train
UNION ALL BY NAME
SELECT 'test' AS cohort, * FROM molecular_test
