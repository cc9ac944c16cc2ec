-- uses: feature_values
FROM feature_values WHERE value IS DISTINCT FROM 0
