-- uses: patients, mutations, clean_outcomes
SELECT cohort, 'mutation_without_patient' AS issue, id, count(*) AS n_rows
FROM mutations ANTI JOIN patients USING (cohort, id) GROUP BY ALL
UNION ALL
SELECT cohort, 'repeated_mutation', id, count(*)
FROM (FROM mutations EXCEPT ALL SELECT DISTINCT * FROM mutations) GROUP BY ALL
UNION ALL
SELECT cohort, 'patient_without_mutation', id, 1
FROM patients ANTI JOIN mutations USING (cohort, id)
UNION ALL
SELECT 'train', 'patient_without_outcome', id, 1
FROM clinical_train ANTI JOIN target_train USING (id)
UNION ALL
SELECT 'train', 'outcome_without_patient', id, 1
FROM target_train ANTI JOIN clinical_train USING (id)
UNION ALL
SELECT 'train', 'unusable_outcome', id, 1 FROM target_train ANTI JOIN clean_outcomes USING (id)
UNION ALL
SELECT 'test', 'also_in_train', id, 1 FROM clinical_test SEMI JOIN clinical_train USING (id)
