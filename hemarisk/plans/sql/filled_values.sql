-- uses: feature_values, clean_outcomes
-- The labelled patients' features, with medians in place of missing values.
WITH labelled AS (FROM feature_values JOIN clean_outcomes USING (id) WHERE cohort = 'train')
SELECT id, os_years, os_status, position, value AS raw, median, coalesce(value, median) AS value
FROM labelled
JOIN (SELECT position, coalesce(median(value), 0) AS median FROM labelled GROUP BY ALL)
    USING (position)
