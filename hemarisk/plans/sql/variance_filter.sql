-- uses: feature_layout, filled_values
SELECT position, feature, coalesce(any_value(median), 0) AS median,
       coalesce(var_pop(value), 0) AS variance, variance > 1e-3 AS kept
FROM feature_layout LEFT JOIN filled_values USING (position)
GROUP BY position, feature
