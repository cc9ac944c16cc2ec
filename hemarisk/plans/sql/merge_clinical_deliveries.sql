-- uses: clinical_csv_ingest, lab_features
SELECT id, center, bm_blast, wbc, anc, monocytes, hb, plt, cytogenetics, delivery_id
FROM (
    SELECT l.*, sent_at FROM clinical_csv_ingest l JOIN clinical_files USING (delivery_id)
    UNION ALL BY NAME
    SELECT l.*, center, cytogenetics
    FROM lab_features l JOIN clinical_test USING (id) WHERE cohort = 'test'
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY sent_at DESC NULLS LAST, delivery_id DESC NULLS LAST, line_no DESC
) = 1
