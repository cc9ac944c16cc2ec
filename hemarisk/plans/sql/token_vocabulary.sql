-- uses: single_terms
SELECT term AS token, support, position FROM single_terms WHERE kind = 'token'
