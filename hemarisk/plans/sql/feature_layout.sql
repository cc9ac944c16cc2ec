-- uses: feature_blocks
SELECT position, feature FROM feature_blocks
