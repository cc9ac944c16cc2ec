-- uses: feature_layout, feature_values
SELECT position, feature, count(id) - count(value) AS n_missing,
       n_missing / nullif(count(id), 0) AS missing_share
FROM feature_layout LEFT JOIN (FROM feature_values WHERE cohort = 'train') USING (position, feature)
GROUP BY position, feature
