-- uses: single_terms
SELECT term AS effect, support, position FROM single_terms WHERE kind = 'effect'
