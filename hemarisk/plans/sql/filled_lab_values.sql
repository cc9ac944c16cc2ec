-- uses: lab_values, clean_outcomes
SELECT cohort, id, feature,
       coalesce(value, median(value) FILTER (cohort = 'train') OVER (PARTITION BY feature), 0) AS value
FROM lab_values
WHERE cohort = 'test' OR id IN (SELECT id FROM clean_outcomes)
