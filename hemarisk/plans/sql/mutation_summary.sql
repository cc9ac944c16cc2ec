-- uses: patients, mutation_totals
FROM mutation_totals SEMI JOIN patients USING (cohort, id)
UNION ALL
SELECT cohort, id, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0
FROM patients ANTI JOIN mutation_totals USING (cohort, id)
