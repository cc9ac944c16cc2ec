-- uses: molecular_csv_ingest
SELECT 'train' AS cohort, * FROM molecular_train
UNION ALL BY NAME
SELECT 'delivered' AS cohort, * FROM molecular_csv_ingest
