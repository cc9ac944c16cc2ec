-- uses: clinical_csv_ingest
SELECT 'train' AS cohort, * FROM clinical_train
UNION ALL BY NAME
SELECT 'delivered' AS cohort, l.*
FROM clinical_csv_ingest l JOIN clinical_files USING (delivery_id)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY sent_at DESC NULLS LAST, delivery_id DESC, line_no DESC
) = 1
