-- uses: single_terms
SELECT term AS gene, support, position, position <= 20 AS is_top
FROM single_terms WHERE kind = 'gene'
