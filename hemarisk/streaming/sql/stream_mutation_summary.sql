-- uses: mutation_totals
SELECT * EXCLUDE (cohort) FROM mutation_totals WHERE cohort = 'train'
