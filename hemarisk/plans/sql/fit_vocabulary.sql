-- uses: single_terms, comutation_pairs
SELECT kind, position, term, NULL::VARCHAR AS term2, support FROM single_terms
UNION ALL
SELECT 'pair', position, gene1, gene2, support FROM comutation_pairs
