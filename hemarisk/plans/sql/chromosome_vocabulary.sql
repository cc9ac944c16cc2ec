-- uses: single_terms
SELECT term AS chromosome, support, position FROM single_terms WHERE kind = 'chromosome'
